WITH r AS (
    SELECT DISTINCT producer, seq, value FROM runs
), e AS (
    SELECT producer, min(seq) FILTER (WHERE value = -1) AS end_seq FROM r GROUP BY producer
), t AS (
    SELECT r.*, e.end_seq, (e.end_seq IS NULL OR r.seq < e.end_seq) AS before_end FROM r JOIN e USING (producer)
), k AS (
    SELECT producer, seq, value FROM t WHERE before_end AND value >= 0
), st AS (
    SELECT producer, bool_or(value = -1) AS ended, max(value) FILTER (WHERE value >= 0) AS top FROM r GROUP BY producer
), lim AS (
    SELECT CASE WHEN count(*) FILTER (WHERE NOT ended AND top IS NULL) > 0 THEN -1
                WHEN count(*) FILTER (WHERE NOT ended) = 0 THEN 9223372036854775807
                ELSE min(top) FILTER (WHERE NOT ended) END AS l
    FROM st
), m AS (
    SELECT row_number() OVER (ORDER BY value, producer, seq) AS position, value, producer, seq FROM k
)
SELECT * FROM m WHERE value <= (SELECT l FROM lim)
