-- uses: event_bookings
WITH refunds AS (
    SELECT *, list_filter(
        map_entries(parameters),
        lambda entry: entry.key NOT IN ('user_pseudo_id', 'event_name', 'event_date', 'items', 'seconds_since_first_touch')
    ) AS entries
    FROM event_bookings
    WHERE event_name = 'refund' AND user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id, event_date, event_ts_us, seconds_since_first_touch,
    room[1] AS room_code, room[2] AS room_name, room_occupancy, check_in_text, check_out_text, room[10] AS value_text,
    entry.key AS param_key, entry.value.text AS param_text
FROM (SELECT *, unnest(if(len(entries) > 0, entries, [NULL])) AS entry FROM refunds)
