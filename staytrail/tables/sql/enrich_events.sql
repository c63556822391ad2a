-- uses: event_traits
SELECT user_pseudo_id, event_name, event_date, event_ts_us,
    make_timestamp(event_us) AS event_time,
    make_timestamp(first_touch_us) AS first_touch_time,
    seconds_since_first_touch, city, country, device_category, brand,
    num_views, num_clicks, num_engagement, num_scrolls, num_events
FROM event_traits
LEFT JOIN (
    SELECT user_pseudo_id,
        count(*) FILTER (event_name = 'page_view') AS num_views,
        count(*) FILTER (event_name = 'click') AS num_clicks,
        count(*) FILTER (event_name = 'user_engagement') AS num_engagement,
        count(*) FILTER (event_name = 'scroll') AS num_scrolls,
        count(*) - count(*) FILTER (event_name IN ('no_availability', 'purchase', 'refund', 'views', 'add_to_cart'))
            AS num_events
    FROM web_events
    GROUP BY ALL
) USING (user_pseudo_id)
