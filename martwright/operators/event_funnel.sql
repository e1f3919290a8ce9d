-- Users that view, click, sign up and purchase in this order within 24 hours.
WITH e AS (SELECT DISTINCT user_id, event_type, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, ts AS first, ts FROM e WHERE event_type = 'view'),
c AS (SELECT DISTINCT v.user_id, v.first, e.ts FROM v JOIN e ON e.user_id = v.user_id AND e.event_type = 'click'
      AND e.ts > v.ts AND e.ts <= v.first + INTERVAL 24 HOUR),
s AS (SELECT DISTINCT c.user_id, c.first, e.ts FROM c JOIN e ON e.user_id = c.user_id AND e.event_type = 'signup'
      AND e.ts > c.ts AND e.ts <= c.first + INTERVAL 24 HOUR),
p AS (SELECT DISTINCT s.user_id, s.first, e.ts FROM s JOIN e ON e.user_id = s.user_id AND e.event_type = 'purchase'
      AND e.ts > s.ts AND e.ts <= s.first + INTERVAL 24 HOUR),
steps AS (
    SELECT 1 AS step, 'view' AS event_type, count(DISTINCT user_id) AS users FROM v
    UNION ALL SELECT 2, 'click', count(DISTINCT user_id) FROM c
    UNION ALL SELECT 3, 'signup', count(DISTINCT user_id) FROM s
    UNION ALL SELECT 4, 'purchase', count(DISTINCT user_id) FROM p
)
SELECT step, event_type, users, users / NULLIF((SELECT users FROM steps WHERE step = 1), 0) AS share FROM steps
