WITH c AS (
    SELECT DISTINCT * FROM crossings WHERE enter_ts IS NOT NULL
), marked AS (
    SELECT *, kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY bridge ORDER BY enter_ts, crossing_id) AS starts
    FROM c
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY bridge ORDER BY enter_ts, crossing_id) AS turn FROM marked
)
SELECT bridge, turn::BIGINT AS turn, kind, min(enter_ts) AS first_enter_ts, max(enter_ts) AS last_enter_ts,
       count(*) AS crossings, count(*) <= CASE WHEN kind = 'pedestrian' THEN 2 ELSE 3 END AS within_limit
FROM numbered
GROUP BY bridge, turn, kind
