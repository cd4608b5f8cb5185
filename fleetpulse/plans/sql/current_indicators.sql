SELECT kv_key, kv_value, written_at,
       CASE WHEN ttl_s IS NOT NULL THEN written_at + to_seconds(ttl_s) END AS expires_at
FROM board_writes
WHERE written_at <= (SELECT max(written_at) FROM board_writes)
QUALIFY row_number() OVER (PARTITION BY kv_key ORDER BY written_at DESC, write_id DESC) = 1
   AND (ttl_s IS NULL OR (SELECT max(written_at) FROM board_writes) < written_at + to_seconds(ttl_s))
