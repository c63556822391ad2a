-- uses: build_users, booking_facts, key_events
SELECT users.*,
    count(*) FILTER (fact = 'purchase') AS purchase_rows,
    count(*) FILTER (fact = 'add_to_cart') AS cart_rows,
    count(*) FILTER (fact = 'no_availability') AS no_availability_rows,
    coalesce(sum(booking_value), 0) AS booking_total
FROM (FROM build_users SEMI JOIN key_events USING (user_pseudo_id)) AS users
LEFT JOIN booking_facts USING (user_pseudo_id)
GROUP BY ALL
