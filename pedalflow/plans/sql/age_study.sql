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
, all_kept AS (SELECT count(*) AS n FROM day),
g AS (SELECT ageRange, count(*) AS trips, sum(travel_time) AS total, max(travel_time) AS mx FROM day GROUP BY ageRange),
t AS (SELECT coalesce(sum(total), 0) AS whole FROM g WHERE ageRange BETWEEN 0 AND 6)
SELECT CAST(b.ageRange AS BIGINT) AS ageRange, coalesce(g.trips, 0) AS trips,
       CASE WHEN a.n > 0 THEN CAST((20000 * CAST(coalesce(g.trips, 0) AS HUGEINT) + a.n) // (2 * a.n) AS DOUBLE) / 100 END AS trip_pct,
       CASE WHEN g.trips > 0 THEN CAST(g.total AS DOUBLE) / CAST(g.trips AS DOUBLE) END AS mean_seconds,
       g.mx AS max_seconds,
       CAST(coalesce(g.total, 0) AS BIGINT) AS total_seconds,
       CASE WHEN t.whole > 0 THEN CAST(coalesce(g.total, 0) AS DOUBLE) * 100 / CAST(t.whole AS DOUBLE) END AS duration_pct
FROM (VALUES (0), (1), (2), (3), (4), (5), (6)) AS b(ageRange) LEFT JOIN g ON g.ageRange = b.ageRange CROSS JOIN all_kept a CROSS JOIN t
