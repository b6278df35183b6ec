WITH c AS (
    SELECT DISTINCT * FROM crossings WHERE enter_ts IS NOT NULL
), instants AS (
    SELECT bridge, request_ts AS ts FROM c UNION SELECT bridge, enter_ts FROM c
    UNION SELECT bridge, exit_ts FROM c WHERE exit_ts IS NOT NULL
), spans AS (
    SELECT bridge, ts, lead(ts) OVER (PARTITION BY bridge ORDER BY ts) AS next_ts FROM instants
), stalled AS (
    SELECT s.bridge, s.ts, s.next_ts,
           s.ts <> lag(s.next_ts, 1, TIMESTAMPTZ '1900-01-01') OVER (PARTITION BY s.bridge ORDER BY s.ts) AS fresh
    FROM spans s
    WHERE s.next_ts IS NOT NULL
      AND EXISTS (SELECT 1 FROM c WHERE c.bridge = s.bridge AND c.request_ts <= s.ts AND c.enter_ts > s.ts)
      AND NOT EXISTS (SELECT 1 FROM c WHERE c.bridge = s.bridge AND c.enter_ts <= s.ts AND c.exit_ts > s.ts)
), numbered AS (
    SELECT *, sum(fresh::INT) OVER (PARTITION BY bridge ORDER BY ts) AS stall FROM stalled
), stalls AS (
    SELECT bridge, min(ts) AS stall_start, max(next_ts) AS stall_end FROM numbered GROUP BY bridge, stall
)
SELECT s.bridge, s.stall_start, s.stall_end, count(*) AS waiting
FROM stalls s JOIN c ON c.bridge = s.bridge AND c.enter_ts > c.request_ts AND c.request_ts < s.stall_end AND c.enter_ts > s.stall_start
GROUP BY ALL
