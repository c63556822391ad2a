-- uses: hotel_facts
SELECT hotel_name, count(*) AS purchases, count(nullif(total_nights, 0)) AS priced_purchases,
    avg(booking_value / nullif(total_nights, 0)) AS mean_price_per_night
FROM hotel_facts
WHERE fact = 'purchase' AND hotel_name IS NOT NULL
GROUP BY hotel_name
