-- uses: booking_facts
SELECT * EXCLUDE (fact, room_name, room_code, booking_value)
FROM booking_facts
WHERE fact = 'no_availability'
