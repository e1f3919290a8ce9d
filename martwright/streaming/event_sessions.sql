-- Sessions of each user: runs of events that follow each other by 30 minutes or less.
WITH e AS (
    SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM e
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM numbered GROUP BY user_id, session
