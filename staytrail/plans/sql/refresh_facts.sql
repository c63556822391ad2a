-- uses: booking_facts, touched_visitors
WITH stored AS (
    SELECT 'purchase' AS fact, * EXCLUDE (event_name) FROM stored_purchases
    UNION ALL BY NAME
    SELECT 'add_to_cart' AS fact, * EXCLUDE (event_name) FROM stored_carts
    UNION ALL BY NAME
    SELECT 'no_availability' AS fact, * FROM stored_no_availability
)
SELECT * FROM booking_facts SEMI JOIN touched_visitors USING (user_pseudo_id)
UNION ALL BY NAME
SELECT * FROM stored ANTI JOIN touched_visitors USING (user_pseudo_id)
