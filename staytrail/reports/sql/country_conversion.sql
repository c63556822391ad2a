-- uses: build_users
SELECT country, count(*) AS visitors, count(*) FILTER (purchase OR add_to_cart) AS converters,
    avg(num_events) AS mean_events, converters / visitors AS conversion_rate
FROM build_users
GROUP BY country
