SELECT DISTINCT seq, ts, site, topic, payload, qos, retain FROM messages
