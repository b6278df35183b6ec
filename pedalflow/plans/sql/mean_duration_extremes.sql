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
, means AS (SELECT ageRange, CAST(sum(travel_time) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS m FROM day GROUP BY ageRange)
SELECT 'highest' AS extreme, ageRange, m AS mean_seconds FROM (SELECT * FROM means ORDER BY m DESC, ageRange LIMIT 1)
UNION ALL
SELECT 'lowest', ageRange, m FROM (SELECT * FROM means ORDER BY m ASC, ageRange LIMIT 1)
