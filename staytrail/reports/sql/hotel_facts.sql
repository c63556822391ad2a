-- uses: booking_facts
SELECT facts.* REPLACE (coalesce(aliases.hotel_name, facts.hotel_name) AS hotel_name)
FROM booking_facts AS facts
LEFT JOIN hotel_aliases AS aliases ON alias_name = facts.hotel_name
