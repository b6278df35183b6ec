WITH e AS (
    SELECT DISTINCT * FROM room_events
), s AS (
    SELECT *, last_value(CASE WHEN action IN ('join', 'quit') THEN action END IGNORE NULLS)
                  OVER (PARTITION BY room, member ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS state
    FROM e
), g AS (
    SELECT *, CASE WHEN action = 'join' AND coalesce(state, 'quit') <> 'join' THEN 'open'
                   WHEN action = 'quit' AND state = 'join' THEN 'close'
                   WHEN action = 'message' AND state = 'join' THEN 'message'
                   ELSE 'ignored' END AS effect
    FROM s
), opens AS (
    SELECT room, member, seq AS join_seq, ts AS join_ts,
           row_number() OVER (PARTITION BY room, member ORDER BY seq) AS n
    FROM g WHERE effect = 'open'
), closes AS (
    SELECT room, member, seq AS quit_seq, ts AS quit_ts,
           row_number() OVER (PARTITION BY room, member ORDER BY seq) AS n
    FROM g WHERE effect = 'close'
), sess AS (
    SELECT o.room, o.member, o.join_seq, o.join_ts, c.quit_seq, c.quit_ts
    FROM opens o LEFT JOIN closes c ON c.room = o.room AND c.member = o.member AND c.n = o.n
), act AS (
    SELECT * FROM g WHERE effect <> 'ignored'
)
SELECT a.seq AS event_seq, a.room, a.member AS sender, p.member AS recipient,
       CASE a.effect WHEN 'open' THEN 'join' WHEN 'close' THEN 'quit' ELSE 'message' END AS kind,
       CASE WHEN a.effect = 'message' THEN a.body END AS body
FROM act a JOIN sess p
  ON p.room = a.room AND p.join_seq <= a.seq AND (p.quit_seq IS NULL OR a.seq < p.quit_seq) AND p.member <> a.member
UNION ALL
SELECT seq, room, member, member, 'ack', CASE WHEN effect = 'message' THEN body END
FROM act WHERE effect IN ('open', 'message')
