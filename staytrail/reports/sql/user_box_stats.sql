-- uses: build_users
WITH metrics AS (
    SELECT purchase::VARCHAR AS purchase, device_category, metric, value
    FROM (
        UNPIVOT build_users ON num_views, num_events, num_engagement, num_scrolls, seconds_since_first_touch
        INTO NAME metric VALUE value
    )
), grouped AS (
    UNPIVOT metrics ON purchase, device_category INTO NAME group_by VALUE group_value
), quartiles AS (
    SELECT group_by, group_value, metric,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM grouped
    GROUP BY ALL
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM grouped
    JOIN quartiles USING (group_by, group_value, metric)
)
SELECT group_by, group_value, metric, count(*) AS visitors, q1, median, q3,
    min(value) FILTER (inside) AS lower_whisker, max(value) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
