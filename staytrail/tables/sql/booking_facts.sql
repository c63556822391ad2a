-- uses: event_bookings
SELECT event_name AS fact, user_pseudo_id, hotel_name,
    CASE WHEN event_name <> 'no_availability' THEN room[2] END AS room_name,
    CASE WHEN event_name <> 'no_availability' THEN room[1] END AS room_code,
    room_occupancy,
    CASE WHEN event_name = 'purchase' THEN booking_value END AS booking_value,
    seconds_since_first_touch,
    stay[1] AS check_in,
    stay[2] AS check_out,
    local_day AS event_date,
    (stay[2] - stay[1])::INTEGER AS total_nights,
    (stay[1] - local_day)::INTEGER AS days_to_check_in,
    event_ts_us
FROM event_bookings
WHERE user_pseudo_id IS NOT NULL
    AND (event_name IN ('add_to_cart', 'no_availability') OR (event_name = 'purchase' AND booking_value IS NOT NULL))
