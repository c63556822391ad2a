SELECT row_number() OVER (ORDER BY event_timestamp NULLS LAST, user_pseudo_id NULLS LAST, event_name NULLS LAST)
        AS event_position,
    event_timestamp AS event_ts_us, user_pseudo_id, event_name
FROM web_events
