WITH c AS (
    SELECT DISTINCT * FROM crossings
)
SELECT a.crossing_id, a.bridge, a.kind,
       (epoch_us(a.enter_ts) - epoch_us(a.request_ts)) / 1e6 AS wait_s,
       count(b.crossing_id) AS overtaken_by,
       count(b.crossing_id) FILTER (b.kind <> a.kind) AS by_other_kinds
FROM c a LEFT JOIN c b
  ON b.bridge = a.bridge AND b.request_ts > a.request_ts AND b.enter_ts IS NOT NULL
 AND b.enter_ts < coalesce(a.enter_ts, TIMESTAMP '9999-01-01')
GROUP BY ALL
