WITH c AS (
    SELECT DISTINCT * FROM crossings
), pairs AS (
    SELECT a.bridge, a.crossing_id AS crossing_a, a.kind AS kind_a, b.crossing_id AS crossing_b, b.kind AS kind_b,
           greatest(a.enter_ts, b.enter_ts) AS overlap_start, least(a.exit_ts, b.exit_ts) AS overlap_end
    FROM c a JOIN c b
      ON a.bridge = b.bridge AND a.kind < b.kind AND a.enter_ts < b.exit_ts AND b.enter_ts < a.exit_ts
    WHERE a.exit_ts > a.enter_ts AND b.exit_ts > b.enter_ts
), involved AS (
    SELECT bridge, kind, count(DISTINCT crossing_id) AS violations FROM (
        SELECT bridge, crossing_a AS crossing_id, kind_a AS kind FROM pairs
        UNION ALL SELECT bridge, crossing_b, kind_b FROM pairs
    ) GROUP BY bridge, kind
), records AS (
    SELECT bridge, kind, count(*) AS n FROM crossings GROUP BY bridge, kind
)
SELECT c.bridge, c.kind, count(*) AS crossings, max(r.n) - count(*) AS duplicates,
       count(*) FILTER (WHERE enter_ts IS NULL) AS never_entered,
       count(*) FILTER (WHERE enter_ts IS NOT NULL AND exit_ts IS NULL) AS on_bridge,
       count(*) FILTER (WHERE exit_ts < enter_ts) AS clock_skew,
       coalesce(max(v.violations), 0) AS violations
FROM c JOIN records r USING (bridge, kind) LEFT JOIN involved v USING (bridge, kind)
GROUP BY c.bridge, c.kind
