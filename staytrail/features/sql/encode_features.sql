-- uses: conversion_dataset
WITH cells AS (
    SELECT user_pseudo_id, name AS source, name || '_' || value AS feature, 1.0::DOUBLE AS value
    FROM (UNPIVOT conversion_dataset ON country, device_category, brand)
    UNION ALL
    SELECT user_pseudo_id, name, name,
        coalesce((value - avg(value) OVER whole_column) / nullif(stddev_pop(value) OVER whole_column, 0), 0)
    FROM (
        UNPIVOT conversion_dataset
        ON no_availability, refund, num_views, num_events, num_engagement, num_scrolls, seconds_since_first_touch
    )
    WINDOW whole_column AS (PARTITION BY name)
)
SELECT user_pseudo_id,
    dense_rank() OVER (ORDER BY list_position([
        'country', 'device_category', 'brand', 'no_availability', 'refund',
        'num_views', 'num_events', 'num_engagement', 'num_scrolls', 'seconds_since_first_touch'
    ], source), feature)::INTEGER - 1 AS feature_index,
    feature, value
FROM cells
