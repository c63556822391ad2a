-- uses: enrich_events
WITH events AS (
    SELECT * REPLACE (
        coalesce(brand, 'Unknown') AS brand,
        CASE device_category WHEN 'None' THEN 'Unknown' ELSE device_category END AS device_category
    )
    FROM enrich_events
    WHERE user_pseudo_id IS NOT NULL
), counted AS (
    SELECT *,
        count(city) OVER (PARTITION BY user_pseudo_id, city) AS same_city,
        count(country) OVER (PARTITION BY user_pseudo_id, country) AS same_country,
        count(device_category) OVER (PARTITION BY user_pseudo_id, device_category) AS same_category,
        count(brand) OVER (PARTITION BY user_pseudo_id, brand) AS same_brand
    FROM events
)
SELECT user_pseudo_id,
    coalesce(
        CASE WHEN regexp_matches(first(city ORDER BY same_city DESC, city), '[^\s\v\x85\p{Z}]')
            THEN first(city ORDER BY same_city DESC, city)
            ELSE first(city ORDER BY event_ts_us NULLS LAST, city) FILTER (city <> '') END,
        'Unknown'
    ) AS city,
    coalesce(first(country ORDER BY same_country DESC, country), 'Unknown') AS country,
    coalesce(first(device_category ORDER BY same_category DESC, device_category), 'Unknown') AS device_category,
    first(brand ORDER BY same_brand DESC, brand) AS brand,
    count(*) FILTER (event_name = 'purchase') > 0 AS purchase,
    count(*) FILTER (event_name = 'no_availability') > 0 AS no_availability,
    count(*) FILTER (event_name = 'refund') > 0 AS refund,
    count(*) FILTER (event_name = 'add_to_cart') > 0 AS add_to_cart,
    max(num_views) AS num_views,
    max(num_events) AS num_events,
    max(num_engagement) AS num_engagement,
    max(num_scrolls) AS num_scrolls,
    max(seconds_since_first_touch) AS seconds_since_first_touch,
    try_strptime(regexp_extract(min(event_date), '^\d{8}$'), '%Y%m%d')::DATE AS first_event_date,
    try_strptime(regexp_extract(max(event_date), '^\d{8}$'), '%Y%m%d')::DATE AS last_event_date
FROM counted
GROUP BY user_pseudo_id
