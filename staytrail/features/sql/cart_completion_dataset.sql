-- uses: hotel_facts, build_users
SELECT user_pseudo_id, (fact = 'purchase')::INTEGER AS purchase, hotel_name, room_code, room_occupancy, country, brand,
    total_nights, days_to_check_in, facts.seconds_since_first_touch, num_views, num_events, num_engagement, num_scrolls
FROM hotel_facts AS facts
JOIN build_users USING (user_pseudo_id)
WHERE fact <> 'no_availability'
QUALIFY row_number() OVER (
    PARTITION BY user_pseudo_id
    ORDER BY fact <> 'purchase', event_ts_us NULLS LAST, hotel_name NULLS LAST, room_code NULLS LAST,
        room_occupancy NULLS LAST, total_nights NULLS LAST, days_to_check_in NULLS LAST, facts.seconds_since_first_touch
) = 1
