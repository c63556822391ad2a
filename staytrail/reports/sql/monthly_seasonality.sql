-- uses: booking_facts
SELECT fact, date_trunc('month', check_in)::DATE AS month, strftime(check_in, '%b %Y') AS month_label,
    count(*) AS row_count
FROM booking_facts
WHERE check_in IS NOT NULL
GROUP BY ALL
