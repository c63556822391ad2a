-- uses: event_bookings
WITH checked AS (
    SELECT
        user_pseudo_id IS NULL AS missing_user,
        coalesce(len(place), 0) < 2 AS bad_geo,
        parameters IS NULL AS bad_params,
        event_date IS NOT NULL AND local_day IS NULL AS bad_event_date,
        (event_name = 'purchase' AND room[10] IS NOT NULL AND booking_value IS NULL) IS TRUE AS bad_value,
        (event_name IN ('purchase', 'no_availability') AND (
            (check_in_text IS NOT NULL AND stay[1] IS NULL) OR (check_out_text IS NOT NULL AND stay[2] IS NULL)
        )) IS TRUE AS bad_stay_date,
        missing_user OR bad_geo OR bad_params OR bad_event_date OR bad_value OR bad_stay_date AS rejected,
        NOT rejected AS accepted
    FROM event_bookings
)
UNPIVOT (SELECT coalesce(sum(COLUMNS(*)::INTEGER), 0)::BIGINT FROM checked) ON COLUMNS(*) INTO NAME rule VALUE row_count
