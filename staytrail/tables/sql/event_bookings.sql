-- uses: event_parameters
-- The events with their hotel, their first room and their stay, both as text and parsed.
WITH rooms AS (
    SELECT *, CASE WHEN json_valid(items) THEN
        CASE WHEN json_array_length(items, '$.v[0].v.f') >= 10 THEN json_extract_string(items, '$.v[0].v.f[*].v') END
    END AS room
    FROM event_parameters
), texts AS (
    SELECT rooms.*,
        coalesce(parameters['hotelName'].text, hotel_hosts.hotel_name) AS hotel_name,
        if(event_name = 'no_availability', parameters['room1_occupancy'].text, room[6]) AS room_occupancy,
        if(event_name = 'no_availability', parameters['checkinDate'].text, room[7]) AS check_in_text,
        if(event_name = 'no_availability', parameters['checkoutDate'].text, room[8]) AS check_out_text,
        try_cast(regexp_extract(regexp_replace(room[10], '[\[\]'']', '', 'g'), '^[-+.\deE\s]+$') AS DOUBLE) AS amount
    FROM rooms
    LEFT JOIN hotel_hosts ON host = nullif(regexp_extract(parameters['page_location'].text, 'https?://([^/]+)', 1), '')
)
SELECT *,
    CASE WHEN isfinite(amount) THEN amount END AS booking_value,
    try_strptime(regexp_extract(event_date, '^\d{8}$'), '%Y%m%d')::DATE AS local_day,
    list_transform([check_in_text, check_out_text], lambda written: coalesce(
        try_strptime(regexp_extract(written, '^\d{4}-\d\d?-\d\d?$'), '%Y-%m-%d'),
        CASE WHEN event_name = 'add_to_cart' THEN coalesce(
            try_strptime(regexp_extract(written, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y'),
            try_strptime(regexp_extract(written, '^\d\d?-\d\d?-\d{4}$'), '%d-%m-%Y'),
            try_strptime(regexp_extract(written, '^\d\d?\.\d\d?\.\d{4}$'), '%d.%m.%Y'),
            try_strptime(regexp_extract(written, '^\d{4}/\d\d?/\d\d?$'), '%Y/%m/%d'),
            try_strptime(regexp_extract(written, '^\d{8}$'), '%Y%m%d'),
            try_strptime(regexp_extract(written, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')
        ) END
    )::DATE) AS stay
FROM texts
