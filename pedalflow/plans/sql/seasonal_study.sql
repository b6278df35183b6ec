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
, s AS (SELECT season, count(*) AS trips, sum(travel_time) AS total FROM nonneg GROUP BY season)
SELECT season, trips, CAST(total AS DOUBLE) / CAST(trips AS DOUBLE) AS mean_seconds,
       CAST((200 * CAST(total AS HUGEINT) + 60 * trips) // (120 * trips) AS DOUBLE) / 100 AS mean_minutes,
       row_number() OVER (ORDER BY trips DESC, season) = 1 AS is_most,
       row_number() OVER (ORDER BY trips ASC, season) = 1 AS is_least
FROM s
