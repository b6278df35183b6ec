WITH r AS (
    SELECT DISTINCT producer, seq, value FROM runs
), e AS (
    SELECT producer, min(seq) FILTER (WHERE value = -1) AS end_seq FROM r GROUP BY producer
), t AS (
    SELECT r.*, e.end_seq, (e.end_seq IS NULL OR r.seq < e.end_seq) AS before_end FROM r JOIN e USING (producer)
), k AS (
    SELECT producer, seq, value FROM t WHERE before_end AND value >= 0
), kv AS (
    SELECT producer, value, lag(value) OVER (PARTITION BY producer ORDER BY seq) AS prev FROM k
), desc_count AS (
    SELECT producer, count(*) FILTER (WHERE prev > value) AS descents FROM kv GROUP BY producer
)
SELECT t.producer,
       max(t.end_seq) IS NOT NULL AS ended,
       count(*) FILTER (WHERE before_end AND value >= 0) AS "values",
       count(*) FILTER (WHERE before_end AND value = -2) AS empty_slots,
       count(*) FILTER (WHERE seq > end_seq) AS strays,
       arg_min(value, seq) FILTER (WHERE before_end AND value >= 0) AS first_value,
       arg_max(value, seq) FILTER (WHERE before_end AND value >= 0) AS last_value,
       coalesce(max(dc.descents), 0) = 0 AS ascending,
       CAST(greatest(coalesce(max(end_seq), max(seq))
                     - count(*) FILTER (WHERE seq >= 1 AND seq <= coalesce(end_seq, seq)), 0) AS BIGINT) AS missing_slots
FROM t LEFT JOIN desc_count dc USING (producer)
GROUP BY t.producer
