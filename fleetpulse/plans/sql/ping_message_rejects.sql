SELECT msg_offset, arrival_time, reason, payload FROM classified WHERE reason IS NOT NULL
