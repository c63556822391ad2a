-- uses: hotel_facts
SELECT hotel_name, count(*) AS purchases, row_number() OVER (ORDER BY count(*) DESC, hotel_name)::INTEGER AS hotel_rank
FROM hotel_facts
WHERE fact = 'purchase' AND hotel_name IS NOT NULL
GROUP BY hotel_name
