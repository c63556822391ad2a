-- uses: event_parameters
SELECT user_pseudo_id, event_name, event_date, event_ts_us,
    parameters['hotelName'].text AS hotel_name_text,
    parameters['page_location'].text AS page_location,
    parameters['checkinDate'].text AS check_in_text,
    parameters['checkoutDate'].text AS check_out_text,
    parameters['room1_occupancy'].text AS room_occupancy,
    nullif(regexp_extract(parameters['page_location'].text, 'https?://([^/]+)', 1), '') AS host
FROM event_parameters
