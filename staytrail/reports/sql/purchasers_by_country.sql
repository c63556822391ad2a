-- uses: build_users
SELECT country, count(*) AS purchasers, avg(seconds_since_first_touch) / 86400 AS mean_days_since_first_touch
FROM build_users
WHERE purchase
GROUP BY country
