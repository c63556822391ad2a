-- uses: booking_facts
SELECT user_pseudo_id, fact AS event_name, * EXCLUDE (user_pseudo_id, fact)
FROM booking_facts
WHERE fact = 'purchase'
