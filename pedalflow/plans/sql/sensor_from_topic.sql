WITH m AS (
    SELECT DISTINCT seq, ts, site, topic, payload FROM messages
)
SELECT seq, ts, CASE WHEN topic = 'temperature' THEN '' ELSE substr(topic, 13) END AS sensor, payload FROM m WHERE (topic = 'temperature' OR starts_with(topic, 'temperature/'))
