WITH m AS (
    SELECT DISTINCT seq, ts, site, topic, payload FROM messages
)
SELECT seq, ts, site, topic, payload FROM m WHERE topic IN ('numbers', 'humidity')
