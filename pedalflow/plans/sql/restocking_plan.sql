WITH t AS (
    SELECT * FROM bike_trips
    WHERE regexp_matches(source_file, '^2019(0[1-9]|1[0-2])_') AND ageRange IS NOT NULL AND travel_time >= 0 AND travel_time < 86400
), ends AS (
    SELECT idunplug_station AS station, date_trunc('hour', unplug_hourTime) AS hour, 1 AS leaves FROM t
    UNION ALL
    SELECT idplug_station, date_trunc('hour', unplug_hourTime + to_seconds(travel_time)), -1 FROM t
), hours AS (
    SELECT station, hour, hour::TIMESTAMP::DATE AS day, sum(leaves) AS net, count(*) FILTER (leaves > 0) AS d, count(*) FILTER (leaves < 0) AS a
    FROM ends WHERE station IS NOT NULL GROUP BY ALL
), running AS (
    SELECT *, sum(net) OVER (PARTITION BY station, day ORDER BY hour) AS total FROM hours
)
SELECT station, day, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals,
       greatest(max(total), 0)::BIGINT AS bikes_needed, greatest(-min(total), 0)::BIGINT AS docks_needed
FROM running GROUP BY station, day
