-- uses: parse_event_params
SELECT param_key, count(param_text) AS filled_rows, (SELECT count(*) FROM web_events) AS row_count
FROM parse_event_params
WHERE param_key NOT IN ('user_pseudo_id', 'event_name', 'event_date', 'items', 'seconds_since_first_touch')
GROUP BY param_key
