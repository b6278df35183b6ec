WITH c AS (
    SELECT DISTINCT * FROM crossings
), pairs AS (
    SELECT a.bridge, a.crossing_id AS crossing_a, a.kind AS kind_a, b.crossing_id AS crossing_b, b.kind AS kind_b,
           greatest(a.enter_ts, b.enter_ts) AS overlap_start, least(a.exit_ts, b.exit_ts) AS overlap_end
    FROM c a JOIN c b
      ON a.bridge = b.bridge AND a.kind < b.kind AND a.enter_ts < b.exit_ts AND b.enter_ts < a.exit_ts
    WHERE a.exit_ts > a.enter_ts AND b.exit_ts > b.enter_ts
)
SELECT * FROM pairs
