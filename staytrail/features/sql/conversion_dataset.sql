-- uses: build_users
SELECT user_pseudo_id, (purchase OR add_to_cart)::INTEGER AS conversion, country, device_category, brand,
    no_availability::INTEGER AS no_availability, refund::INTEGER AS refund,
    num_views, num_events, num_engagement, num_scrolls, seconds_since_first_touch,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY purchase OR add_to_cart)) AS class_weight
FROM build_users
