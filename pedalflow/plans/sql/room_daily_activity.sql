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
), reached AS (
    SELECT m.seq, count(*) AS n
    FROM g m JOIN sess p
      ON p.room = m.room AND p.join_seq <= m.seq AND (p.quit_seq IS NULL OR m.seq < p.quit_seq) AND p.member <> m.member
    WHERE m.effect = 'message' GROUP BY m.seq
)
SELECT g.room, g.ts::TIMESTAMP::DATE AS day, count(DISTINCT g.member) AS active_members,
       count(*) FILTER (g.effect = 'message') AS messages, coalesce(sum(reached.n), 0)::BIGINT AS deliveries
FROM g LEFT JOIN reached ON reached.seq = g.seq
WHERE g.effect <> 'ignored'
GROUP BY ALL
