-- uses: hotel_facts
SELECT user_pseudo_id, hotel_name, room_code, booking_value, check_in, total_nights,
    booking_value / nullif(total_nights, 0) AS price_per_night, event_ts_us
FROM hotel_facts
WHERE fact = 'purchase' AND hotel_name IS DISTINCT FROM 'Velmara Tide House'
