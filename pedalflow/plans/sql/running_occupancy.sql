WITH c AS (
    SELECT DISTINCT * FROM crossings
), c2 AS (
    SELECT * FROM c WHERE NOT coalesce(exit_ts < enter_ts, false)
), inst AS (
    SELECT DISTINCT bridge, kind, ts FROM (
        SELECT bridge, kind, request_ts AS ts FROM c2
        UNION ALL SELECT bridge, kind, enter_ts FROM c2
        UNION ALL SELECT bridge, kind, exit_ts FROM c2
    ) WHERE ts IS NOT NULL
)
SELECT i.bridge, i.kind, i.ts,
       count(*) FILTER (WHERE x.request_ts <= i.ts AND (x.enter_ts IS NULL OR x.enter_ts > i.ts)) AS waiting,
       count(*) FILTER (WHERE x.enter_ts <= i.ts AND (x.exit_ts IS NULL OR x.exit_ts > i.ts)) AS inside,
       count(*) FILTER (WHERE x.exit_ts <= i.ts) AS finished
FROM inst i JOIN c2 x ON x.bridge = i.bridge AND x.kind = i.kind
GROUP BY i.bridge, i.kind, i.ts
