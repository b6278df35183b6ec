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
), returns AS (
    SELECT room, member, join_seq, lag(quit_seq) OVER (PARTITION BY room, member ORDER BY join_seq) AS left_seq FROM sess
)
SELECT r.room, r.member AS recipient, r.join_seq, m.seq AS event_seq, m.member AS sender, m.body
FROM returns r JOIN g m ON m.room = r.room AND m.effect = 'message' AND m.seq > r.left_seq AND m.seq < r.join_seq
