SELECT max_by(kv_value, (written_at, write_id)) AS latest_time_text,
       CASE WHEN regexp_full_match(split_part(max_by(kv_value, (written_at, write_id)), '.', 1),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(split_part(max_by(kv_value, (written_at, write_id)), '.', 1), '%Y-%m-%d %H:%M:%S') END
         AS latest_time
FROM board_writes WHERE kv_key = 'bus:latest_time'
