SELECT event_name, count(*) AS events, row_number() OVER (ORDER BY count(*) DESC, event_name)::INTEGER AS name_rank
FROM web_events
WHERE user_pseudo_id IS NOT NULL AND event_name IS NOT NULL
GROUP BY event_name
