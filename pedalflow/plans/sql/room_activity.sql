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
), cnt AS (
    SELECT *, sum(CASE effect WHEN 'open' THEN 1 WHEN 'close' THEN -1 ELSE 0 END)
                  OVER (PARTITION BY room ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS present
    FROM g
)
SELECT room, count(*) AS events,
       count(*) FILTER (WHERE effect = 'message') AS messages,
       count(*) FILTER (WHERE action = 'message' AND effect = 'ignored') AS ignored_messages,
       count(*) FILTER (WHERE action = 'join' AND effect = 'ignored') AS ignored_joins,
       count(*) FILTER (WHERE action = 'quit' AND effect = 'ignored') AS ignored_quits,
       CAST(coalesce(sum(present - 1) FILTER (WHERE effect = 'message'), 0) AS BIGINT) AS deliveries,
       CAST(greatest(max(present), 0) AS BIGINT) AS peak_members
FROM cnt GROUP BY room
