WITH c AS (
    SELECT DISTINCT * FROM crossings WHERE exit_ts > enter_ts
), met AS (
    SELECT a.bridge, a.crossing_id, greatest(a.enter_ts, b.enter_ts) AS s, least(a.exit_ts, b.exit_ts) AS e
    FROM c a JOIN c b ON b.bridge = a.bridge AND b.kind <> a.kind AND a.enter_ts < b.exit_ts AND b.enter_ts < a.exit_ts
), hours AS (
    SELECT bridge, crossing_id, e, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS hour
    FROM met
)
SELECT bridge, hour, count(DISTINCT crossing_id) AS crossings
FROM hours WHERE hour < e
GROUP BY ALL
