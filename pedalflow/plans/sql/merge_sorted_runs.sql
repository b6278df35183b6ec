WITH r AS (
    SELECT DISTINCT producer, seq, value FROM runs
), e AS (
    SELECT producer, min(seq) FILTER (WHERE value = -1) AS end_seq FROM r GROUP BY producer
), t AS (
    SELECT r.*, e.end_seq, (e.end_seq IS NULL OR r.seq < e.end_seq) AS before_end FROM r JOIN e USING (producer)
), k AS (
    SELECT producer, seq, value FROM t WHERE before_end AND value >= 0
)
SELECT row_number() OVER (ORDER BY value, producer, seq) AS position, value, producer, seq FROM k
