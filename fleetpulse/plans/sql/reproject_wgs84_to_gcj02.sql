SELECT msg_offset, gcj_lng, gcj_lat FROM bd09
