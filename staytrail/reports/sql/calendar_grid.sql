-- uses: stay_days
WITH days AS (
    SELECT stay_day, month(stay_day)::INTEGER AS month_no,
        count(*) FILTER (isodow(stay_day) = 1 AND day(stay_day) > 1)
            OVER (PARTITION BY month(stay_day) ORDER BY stay_day)::INTEGER AS week_row,
        (isodow(stay_day) - 1)::INTEGER AS weekday
    FROM (SELECT DATE '2025-01-01' + unnest(range(365))::INTEGER AS stay_day)
)
SELECT fact, stay_day, month_no, week_row, weekday, count(hotel_name) AS stay_count
FROM (SELECT *, unnest(['purchase', 'add_to_cart', 'no_availability']) AS fact FROM days)
LEFT JOIN stay_days USING (fact, stay_day)
GROUP BY ALL
