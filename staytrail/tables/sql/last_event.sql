SELECT user_pseudo_id, event_name AS last_event_name,
    CASE WHEN event_name IS NOT NULL THEN event_timestamp END AS event_ts_us
FROM web_events
WHERE user_pseudo_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_pseudo_id ORDER BY event_name IS NULL, event_timestamp DESC NULLS FIRST, event_name DESC
) = 1
