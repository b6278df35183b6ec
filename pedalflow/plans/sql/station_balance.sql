WITH study AS (
    SELECT trip_id, CAST(substr(source_file, 5, 2) AS INTEGER) AS month,
           ageRange, idplug_station, idunplug_station, travel_time
    FROM bike_trips
    WHERE regexp_matches(source_file, '^2019(0[1-9]|1[0-2])_')
), seasoned AS (
    SELECT *, CASE WHEN month <= 2 THEN 'winter' WHEN month <= 5 THEN 'spring'
                   WHEN month <= 8 THEN 'summer' ELSE 'autumn' END AS season
    FROM study
), nonneg AS (
    SELECT * FROM seasoned WHERE ageRange IS NOT NULL AND travel_time >= 0
), day AS (
    SELECT * FROM nonneg WHERE travel_time < 86400
), sides AS (
    SELECT month, idunplug_station AS station, 1 AS out_n, 0 AS in_n FROM day WHERE idunplug_station IS NOT NULL
    UNION ALL
    SELECT month, idplug_station, 0, 1 FROM day WHERE idplug_station IS NOT NULL
)
SELECT month, station, CAST(sum(out_n) AS BIGINT) AS departures, CAST(sum(in_n) AS BIGINT) AS arrivals,
       CAST(sum(out_n) - sum(in_n) AS BIGINT) AS net_departures
FROM sides GROUP BY month, station
