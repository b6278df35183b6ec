WITH t AS (
    SELECT DISTINCT seq, ts, site, CASE WHEN topic = 'temperature' THEN '' ELSE substr(topic, 13) END AS sensor,
           trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS p
    FROM messages WHERE topic = 'temperature' OR starts_with(topic, 'temperature/')
), r AS (
    SELECT seq, ts, site, sensor,
           CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN CAST(TRY_CAST(p AS BIGINT) AS DOUBLE)
                WHEN regexp_full_match(p, '[+-]?(([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)') THEN TRY_CAST(p AS DOUBLE)
           END AS num
    FROM t
), latest AS (
    SELECT a.seq, a.ts, a.site, a.sensor, a.num, b.sensor AS peer, arg_max(b.num, (b.ts, b.seq)) AS shown
    FROM r a JOIN r b ON a.site = b.site AND a.sensor <> b.sensor AND (b.ts, b.seq) < (a.ts, a.seq)
                     AND b.ts >= a.ts - INTERVAL 10 MINUTE
    WHERE a.num IS NOT NULL AND b.num IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT seq, ts, site, sensor, num, avg(shown) AS peers FROM latest GROUP BY ALL
)
SELECT site, sensor, CAST(ts AS DATE) AS day, count(*) AS readings, avg(num) AS mean_value, avg(peers) AS peer_mean
FROM compared GROUP BY site, sensor, CAST(ts AS DATE)
