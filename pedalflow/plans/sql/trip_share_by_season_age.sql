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
, totals AS (SELECT season, count(*) AS total FROM nonneg GROUP BY season),
counts AS (SELECT season, ageRange, count(*) AS n FROM nonneg GROUP BY season, ageRange)
SELECT t.season, CAST(b.ageRange AS BIGINT) AS ageRange, coalesce(c.n, 0) AS trips,
       CAST((20000 * CAST(coalesce(c.n, 0) AS HUGEINT) + t.total) // (2 * t.total) AS DOUBLE) / 100 AS trip_pct
FROM totals t CROSS JOIN (VALUES (0), (1), (2), (3), (4), (5), (6)) AS b(ageRange)
LEFT JOIN counts c ON c.season = t.season AND c.ageRange = b.ageRange
