SELECT msg_offset, bd_lng, bd_lat FROM bd09
