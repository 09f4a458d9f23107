-- Each user's mix of event types.
SELECT user_id, event_type, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS weight
FROM events WHERE user_id IS NOT NULL GROUP BY user_id, event_type
QUALIFY event_type IS NOT NULL
