SELECT coalesce(strftime(make_timestamp(event_timestamp), '%Y-%m-%d'), 'unknown') AS event_day,
    count(*) AS row_count, count(DISTINCT user_pseudo_id) AS visitors,
    min(event_timestamp) AS first_ts_us, max(event_timestamp) AS last_ts_us,
    sum(length(concat(event_params, device, geo, items)))::BIGINT AS json_chars
FROM web_events
GROUP BY ALL
