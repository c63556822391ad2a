-- uses: hotel_facts
-- One row per fact and day that it covers or asks for.
SELECT fact, coalesce(hotel_name, 'Unknown') AS hotel_name, stay_day
FROM (SELECT *, check_in + unnest(range(total_nights + 1))::INTEGER AS stay_day FROM hotel_facts)
WHERE fact = 'purchase' OR stay_day IS DISTINCT FROM event_date
