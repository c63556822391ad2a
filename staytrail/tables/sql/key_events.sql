-- The key events of known visitors, with their UTC day.
SELECT user_pseudo_id, make_timestamp(event_timestamp)::DATE AS event_day
FROM web_events
WHERE user_pseudo_id IS NOT NULL AND event_name IN (
    'purchase', 'no_availability', 'refund', 'cancel_booking_attempt', 'cancel_booking_error', 'add_to_cart'
)
