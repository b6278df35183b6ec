WITH c AS (
    SELECT DISTINCT * FROM crossings
), done AS (
    SELECT * FROM c WHERE enter_ts IS NOT NULL AND exit_ts IS NOT NULL AND exit_ts >= enter_ts
)
SELECT bridge, kind, make_timestamp(epoch_us(exit_ts) - epoch_us(exit_ts) % 3600000000) AS hour, count(*) AS finished,
       CAST(sum(epoch_us(exit_ts) - epoch_us(enter_ts)) AS DOUBLE) / count(*) / 1e6 AS mean_inside_s
FROM done GROUP BY 1, 2, 3
