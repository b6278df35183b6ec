WITH c AS (
    SELECT DISTINCT * FROM crossings
), e AS (
    SELECT * FROM c WHERE enter_ts IS NOT NULL AND NOT coalesce(exit_ts < enter_ts, false)
), inst AS (
    SELECT DISTINCT bridge, kind, enter_ts AS ts FROM e
    UNION SELECT DISTINCT bridge, kind, exit_ts FROM e WHERE exit_ts IS NOT NULL
), cnt AS (
    SELECT i.bridge, i.kind, i.ts,
           count(*) FILTER (WHERE x.enter_ts <= i.ts AND (x.exit_ts IS NULL OR x.exit_ts > i.ts)) AS inside
    FROM inst i JOIN e x ON x.bridge = i.bridge AND x.kind = i.kind
    GROUP BY i.bridge, i.kind, i.ts
)
SELECT bridge, kind, inside AS peak_inside, ts AS first_peak_ts
FROM (SELECT *, row_number() OVER (PARTITION BY bridge, kind ORDER BY inside DESC, ts) AS rn FROM cnt)
WHERE rn = 1
