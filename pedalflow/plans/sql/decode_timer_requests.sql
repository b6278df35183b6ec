WITH m AS (
    SELECT DISTINCT seq, ts, site, topic, payload FROM messages
), req AS (
    SELECT seq, ts, payload,
           regexp_matches(payload, '(?s)^[^,]*,[^,]*,.*$') AS two_commas,
           regexp_extract(payload, '(?s)^([^,]*),([^,]*),(.*)$', 1) AS f_target,
           regexp_extract(payload, '(?s)^([^,]*),([^,]*),(.*)$', 2) AS f_delay,
           regexp_extract(payload, '(?s)^([^,]*),([^,]*),(.*)$', 3) AS f_body
    FROM m WHERE topic = 'clients/timeout'
), dec AS (
    SELECT seq, ts,
           coalesce(two_commas AND f_target <> '' AND regexp_full_match(f_delay, '[0-9]+')
                    AND TRY_CAST(f_delay AS BIGINT) IS NOT NULL, false) AS valid,
           f_target, TRY_CAST(f_delay AS BIGINT) AS f_delay, f_body
    FROM req
)
SELECT seq, ts, CASE WHEN valid THEN f_target END AS target, CASE WHEN valid THEN f_delay END AS delay_s,
       CASE WHEN valid THEN f_body END AS body, valid
FROM dec
