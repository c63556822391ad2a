-- uses: purchases_outside_flagship
SELECT hotel_name, count(*) AS purchases, row_number() OVER (ORDER BY count(*) DESC, hotel_name)::INTEGER AS hotel_rank
FROM purchases_outside_flagship
WHERE hotel_name IS NOT NULL
GROUP BY hotel_name
