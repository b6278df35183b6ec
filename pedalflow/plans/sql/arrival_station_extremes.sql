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
)
, counts AS (SELECT idplug_station AS station, count(*) AS n FROM day WHERE idplug_station IS NOT NULL GROUP BY idplug_station)
SELECT 'most' AS extreme, station, n AS trips FROM (SELECT * FROM counts ORDER BY n DESC, station LIMIT 1)
UNION ALL
SELECT 'least', station, n FROM (SELECT * FROM counts ORDER BY n ASC, station LIMIT 1)
