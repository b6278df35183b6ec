WITH tagged AS (
    SELECT CASE
             WHEN NOT coalesce(regexp_matches(source_file, '^2019(0[1-9]|1[0-2])_'), false) THEN 'no_month_file'
             WHEN ageRange IS NULL THEN 'null_age'
             WHEN travel_time IS NULL THEN 'null_duration'
             WHEN travel_time < 0 THEN 'negative_duration'
             WHEN travel_time >= 86400 THEN 'day_or_longer'
             ELSE 'kept' END AS reason
    FROM bike_trips
), reasons AS (
    SELECT * FROM (VALUES ('no_month_file'), ('null_age'), ('null_duration'), ('negative_duration'),
                          ('day_or_longer'), ('kept')) AS r(reason)
)
SELECT r.reason, count(t.reason) AS rows
FROM reasons r LEFT JOIN tagged t ON t.reason = r.reason
GROUP BY r.reason
