-- uses: cart_completion_dataset
SELECT coalesce(hotel_name, 'Unknown') AS hotel_name, count(*) AS visitors, count(*) FILTER (purchase = 1) AS buyers,
    buyers / visitors AS completion_rate,
    avg(days_to_check_in) FILTER (purchase = 1) AS buyer_lead_days,
    avg(days_to_check_in) FILTER (purchase = 0) AS abandoner_lead_days
FROM cart_completion_dataset
GROUP BY 1
