-- Every archive line with parsed values and the first reject reason (NULL when it parses).
SELECT *,
  CASE WHEN vehicle_id IS NULL THEN 'bad_vehicle'
       WHEN gps_time IS NULL THEN 'bad_time'
       WHEN lat IS NULL OR lng IS NULL THEN 'bad_coordinate'
       WHEN speed IS NULL THEN 'bad_speed' END AS reason
FROM (
  SELECT chehao, gpsshijian_, weidu, jingdu, sudu, xianlu, zhandianmingcheng, jiashiyuan,
    CAST(CAST(trunc(veh_num) AS BIGINT) AS VARCHAR) AS vehicle_id,
    CASE WHEN regexp_full_match(trim(gpsshijian_), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              AND CAST(regexp_extract(trim(gpsshijian_), ':([0-9]{1,2})$', 1) AS INTEGER) < 60
         THEN try(make_timestamp(
           CAST(regexp_extract(trim(gpsshijian_), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS BIGINT),
           CAST(regexp_extract(trim(gpsshijian_), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS BIGINT),
           CAST(regexp_extract(trim(gpsshijian_), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS BIGINT),
           CAST(regexp_extract(trim(gpsshijian_), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 4) AS BIGINT),
           CAST(regexp_extract(trim(gpsshijian_), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 5) AS BIGINT),
           CAST(regexp_extract(trim(gpsshijian_), '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 6) AS DOUBLE)))
    END AS gps_time,
    lat_num / 600000e0 AS lat, lng_num / 600000e0 AS lng, speed_num AS speed,
    CASE WHEN line_num IS NOT NULL THEN CAST(CAST(trunc(line_num) AS BIGINT) AS VARCHAR) || '路' ELSE '未知' END AS line,
    CASE WHEN zhandianmingcheng IS NULL OR trim(zhandianmingcheng) = '' OR trim(zhandianmingcheng) = '未知' THEN '未知'
         ELSE trim(zhandianmingcheng) END AS station
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(chehao, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                AND isfinite(TRY_CAST(trim(chehao) AS DOUBLE)) THEN TRY_CAST(trim(chehao) AS DOUBLE) END AS veh_num,
      CASE WHEN regexp_full_match(weidu, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                AND isfinite(TRY_CAST(trim(weidu) AS DOUBLE)) THEN TRY_CAST(trim(weidu) AS DOUBLE) END AS lat_num,
      CASE WHEN regexp_full_match(jingdu, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                AND isfinite(TRY_CAST(trim(jingdu) AS DOUBLE)) THEN TRY_CAST(trim(jingdu) AS DOUBLE) END AS lng_num,
      CASE WHEN regexp_full_match(sudu, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                AND isfinite(TRY_CAST(trim(sudu) AS DOUBLE)) THEN TRY_CAST(trim(sudu) AS DOUBLE) END AS speed_num,
      CASE WHEN regexp_full_match(xianlu, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                AND isfinite(TRY_CAST(trim(xianlu) AS DOUBLE)) THEN TRY_CAST(trim(xianlu) AS DOUBLE) END AS line_num
    FROM gps_archive
  )
)
