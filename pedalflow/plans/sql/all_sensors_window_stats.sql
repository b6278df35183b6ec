WITH m AS (
    SELECT DISTINCT seq, ts, site, topic, payload FROM messages
), t AS (
    SELECT seq, ts, site, topic, payload, trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS p FROM m WHERE (topic = 'temperature' OR starts_with(topic, 'temperature/'))
), cls AS (
    SELECT *,
           CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS int_value,
           CASE WHEN regexp_full_match(p, '[+-]?(([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)') THEN TRY_CAST(p AS DOUBLE) END AS real_value
    FROM t
), typed AS (
    SELECT *, CASE WHEN int_value IS NOT NULL THEN 'integer' WHEN real_value IS NOT NULL THEN 'real' ELSE 'invalid' END AS kind,
           coalesce(CAST(int_value AS DOUBLE), real_value) AS num
    FROM cls
)
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS window_start, make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) + INTERVAL 5 SECOND AS window_end,
       count(*) AS readings, min(num) AS min_value, max(num) AS max_value, avg(num) AS mean_value
FROM typed WHERE num IS NOT NULL GROUP BY 1, 2
