WITH c AS (
    SELECT DISTINCT * FROM crossings
)
SELECT bridge, kind, count(*) AS requests, count(enter_ts) AS entered, count(*) - count(enter_ts) AS never_entered,
       CASE WHEN count(enter_ts) > 0
            THEN CAST(sum(epoch_us(enter_ts) - epoch_us(request_ts)) AS DOUBLE) / count(enter_ts) / 1e6 END AS mean_wait_s,
       max(epoch_us(enter_ts) - epoch_us(request_ts)) / 1e6 AS max_wait_s
FROM c GROUP BY bridge, kind
