WITH m AS (
    SELECT DISTINCT seq, ts, site, topic, payload FROM messages
), t AS (
    SELECT seq, ts, site, topic, payload, trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS p FROM m WHERE topic IN ('temperature/site0/t0', 'humidity')
), cls AS (
    SELECT *,
           CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS int_value,
           CASE WHEN regexp_full_match(p, '[+-]?(([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)') THEN TRY_CAST(p AS DOUBLE) END AS real_value
    FROM t
), typed AS (
    SELECT *, CASE WHEN int_value IS NOT NULL THEN 'integer' WHEN real_value IS NOT NULL THEN 'real' ELSE 'invalid' END AS kind,
           coalesce(CAST(int_value AS DOUBLE), real_value) AS num
    FROM cls
), marks AS (
    SELECT seq, ts, site, topic, num,
           CASE WHEN topic = 'temperature/site0/t0' AND num > 25 THEN 1
                WHEN topic = 'temperature/site0/t0' AND num < 25 THEN 0 END AS sig,
           CASE WHEN topic = 'humidity' AND num > 70 THEN 1 END AS big,
           row_number() OVER (ORDER BY ts, seq) AS pos
    FROM typed WHERE num IS NOT NULL
), scanned AS (
    SELECT *,
           max(CASE WHEN sig IS NOT NULL THEN pos END)
               OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sig_pos,
           max(CASE WHEN big = 1 THEN pos END)
               OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS big_pos
    FROM marks
)
SELECT s.seq, s.ts, s.site, s.num AS humidity
FROM scanned s JOIN marks g ON g.pos = s.sig_pos
WHERE s.topic = 'humidity' AND g.sig = 1 AND (s.big_pos IS NULL OR s.big_pos < s.sig_pos)
