-- uses: event_traits
SELECT user_pseudo_id, event_name, event_ts_us,
    coalesce(known, avg(known) OVER (PARTITION BY event_name)) AS seconds_since_first_touch,
    known IS NULL AS imputed
FROM (SELECT *, (event_us - first_touch_us) / 1e6 AS known FROM event_traits)
WHERE user_pseudo_id IS NOT NULL AND event_name IN ('purchase', 'add_to_cart', 'no_availability')
