-- uses: event_traits
-- The events with the last entry of each parameter key, as a map from the key to its text and number of filled slots.
WITH entries AS (
    SELECT *, list_transform(
        CASE WHEN json_valid(event_params) THEN
            CASE WHEN json_type(event_params, '$.v') = 'ARRAY' THEN json_extract(event_params, '$.v[*].v.f') END
        END,
        lambda entry: {
            'key': json_extract_string(entry, '$[0].v'),
            'slots': list_filter(json_extract_string(entry, '$[1].v.f[*].v'), lambda slot: slot IS NOT NULL)
        }
    ) AS pairs
    FROM event_traits
)
SELECT * EXCLUDE (pairs), map_from_entries(list_transform(
    list_filter(pairs, lambda pair, i: pair.key IS NOT NULL
        AND NOT list_contains(list_transform(pairs[i + 1:], lambda later: later.key), pair.key)),
    lambda pair: (pair.key, {
        'text': CASE WHEN len(pair.slots) > 0
            THEN regexp_replace(array_to_string(pair.slots, ', '), '[\[\]'']', '', 'g') END,
        'slot_count': len(pair.slots)::INTEGER
    })
)) AS parameters
FROM entries
