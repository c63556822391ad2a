SELECT facts.*, country, brand, num_views, num_events, num_engagement, num_scrolls,
    stored_users.seconds_since_first_touch AS user_seconds_since_first_touch
FROM (FROM stored_purchases UNION ALL BY NAME FROM stored_carts) AS facts
LEFT JOIN stored_users USING (user_pseudo_id)
