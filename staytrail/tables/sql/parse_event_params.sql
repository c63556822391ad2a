-- uses: event_parameters
SELECT user_pseudo_id, event_name, event_ts_us,
    entry.key AS param_key, entry.value.text AS param_text, entry.value.slot_count AS slot_count
FROM (SELECT user_pseudo_id, event_name, event_ts_us, unnest(map_entries(parameters)) AS entry FROM event_parameters)
