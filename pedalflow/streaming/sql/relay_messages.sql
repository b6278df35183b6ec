WITH m AS (
    SELECT DISTINCT seq, ts, site, topic, payload FROM messages
)
SELECT seq, ts, 'clients/test' AS topic, payload FROM m WHERE (topic = 'temperature' OR starts_with(topic, 'temperature/')) AND topic <> 'clients/test'
