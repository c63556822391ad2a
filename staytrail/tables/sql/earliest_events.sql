-- uses: event_traits
SELECT event_ts_us, user_pseudo_id, event_name, city, country, device_category, brand
FROM event_traits
ORDER BY event_ts_us NULLS LAST, user_pseudo_id NULLS LAST, event_name NULLS LAST, geo NULLS LAST, device NULLS LAST
LIMIT 5
