-- The raw events with their times floored to the millisecond, and with their place and device.
WITH parsed AS (
    SELECT *,
        event_timestamp - (event_timestamp % 1000 + 1000) % 1000 AS event_us,
        user_first_touch_timestamp - (user_first_touch_timestamp % 1000 + 1000) % 1000 AS first_touch_us,
        CASE WHEN json_valid(geo) THEN json_extract_string(geo, '$.v.f[*].v') END AS place,
        CASE WHEN json_valid(device) THEN json_extract_string(device, '$.v.f[*].v') END AS gadget
    FROM web_events
)
SELECT *,
    event_timestamp AS event_ts_us,
    coalesce((event_us - first_touch_us) // 1000 / 1000.0::DOUBLE, 0) AS seconds_since_first_touch,
    CASE WHEN len(place) >= 2 THEN place[1] END AS city,
    place[2] AS country,
    CASE WHEN len(gadget) >= 2 THEN gadget[1] END AS device_category,
    gadget[2] AS brand
FROM parsed
