WITH study AS (
    SELECT trip_id, CAST(substr(source_file, 5, 2) AS INTEGER) AS month,
           ageRange, idplug_station, idunplug_station, travel_time,
           user_day_code, unplug_hourTime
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
SELECT season, CAST(floor((epoch(unplug_hourTime)::BIGINT % 86400) / 3600) AS INTEGER) AS hour, count(*) AS trips
FROM nonneg WHERE unplug_hourTime IS NOT NULL GROUP BY 1, 2
