SELECT * FROM web_events WHERE make_timestamp(event_timestamp)::DATE = DATE '2025-04-30'
