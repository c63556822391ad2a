-- uses: key_events
SELECT DISTINCT user_pseudo_id FROM key_events WHERE event_day = DATE '2025-04-30'
