-- uses: key_events
SELECT DISTINCT user_pseudo_id FROM key_events
