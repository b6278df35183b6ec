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
, freq AS (
    SELECT 'nonneg' AS profile, 'season' AS dimension, season AS value, CAST(NULL AS BIGINT) AS num_key, count(*) AS trips
    FROM nonneg GROUP BY season
    UNION ALL
    SELECT 'nonneg', 'month', CAST(month AS VARCHAR), month, count(*) FROM nonneg GROUP BY month
    UNION ALL
    SELECT 'nonneg', 'ageRange', CAST(ageRange AS VARCHAR), ageRange, count(*) FROM nonneg GROUP BY ageRange
    UNION ALL
    SELECT 'day', 'ageRange', CAST(ageRange AS VARCHAR), ageRange, count(*) FROM day GROUP BY ageRange
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY profile, dimension ORDER BY trips DESC, num_key, value) AS most_rank,
           row_number() OVER (PARTITION BY profile, dimension ORDER BY trips ASC, num_key, value) AS least_rank
    FROM freq
)
SELECT dimension AS series,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY num_key, value) AS INTEGER) AS position,
       value AS label, trips
FROM freq
WHERE (profile = 'nonneg' AND dimension IN ('season', 'month')) OR (profile = 'day' AND dimension = 'ageRange')
