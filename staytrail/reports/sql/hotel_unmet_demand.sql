-- uses: stay_days
SELECT hotel_name, stay_day,
    count(*) FILTER (fact = 'purchase') AS bookings,
    count(*) FILTER (fact = 'add_to_cart') AS carts,
    count(*) FILTER (fact = 'no_availability') AS failed_searches,
    failed_searches / nullif(failed_searches + bookings, 0) AS unmet_share
FROM stay_days
GROUP BY hotel_name, stay_day
