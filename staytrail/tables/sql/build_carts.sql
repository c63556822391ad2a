-- uses: booking_facts
SELECT user_pseudo_id, fact AS event_name, * EXCLUDE (user_pseudo_id, fact, booking_value)
FROM booking_facts
WHERE fact = 'add_to_cart'
