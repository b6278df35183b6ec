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
, sums AS (SELECT ageRange, sum(travel_time) AS s FROM day WHERE ageRange BETWEEN 0 AND 6 GROUP BY ageRange),
whole AS (SELECT coalesce(sum(s), 0) AS t FROM sums)
SELECT CAST(b.ageRange AS BIGINT) AS ageRange, CAST(coalesce(s.s, 0) AS BIGINT) AS total_seconds,
       CASE WHEN w.t > 0 THEN CAST(coalesce(s.s, 0) AS DOUBLE) * 100 / CAST(w.t AS DOUBLE) END AS duration_pct
FROM (VALUES (0), (1), (2), (3), (4), (5), (6)) AS b(ageRange) LEFT JOIN sums s ON s.ageRange = b.ageRange CROSS JOIN whole w
