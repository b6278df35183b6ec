WITH m AS (
    SELECT DISTINCT seq, ts, site, topic, payload FROM messages
), t AS (
    SELECT seq, ts, site, topic, payload, trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS p FROM m WHERE topic = 'numbers'
), cls AS (
    SELECT *,
           CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS int_value,
           CASE WHEN regexp_full_match(p, '[+-]?(([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)') THEN TRY_CAST(p AS DOUBLE) END AS real_value
    FROM t
), typed AS (
    SELECT *, CASE WHEN int_value IS NOT NULL THEN 'integer' WHEN real_value IS NOT NULL THEN 'real' ELSE 'invalid' END AS kind,
           coalesce(CAST(int_value AS DOUBLE), real_value) AS num
    FROM cls
), kinds AS (
    SELECT * FROM (VALUES ('integer'), ('real'), ('invalid')) AS k(kind)
)
SELECT k.kind, CAST(NULL AS BIGINT) AS int_value, CAST(NULL AS DOUBLE) AS real_value, count(t.seq) AS messages
FROM kinds k LEFT JOIN typed t ON t.kind = k.kind GROUP BY k.kind
UNION ALL
SELECT 'integer', int_value, NULL, count(*) FROM typed WHERE kind = 'integer' GROUP BY int_value
UNION ALL
SELECT 'real', NULL, CASE WHEN real_value = 0 THEN 0.0 ELSE real_value END, count(*) FROM typed WHERE kind = 'real'
GROUP BY CASE WHEN real_value = 0 THEN 0.0 ELSE real_value END
