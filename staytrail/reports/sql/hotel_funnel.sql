-- uses: funnel_steps, event_bookings
WITH located AS (
    SELECT coalesce(aliases.hotel_name, events.hotel_name, 'Unknown') AS hotel_name, step_no, event_name
    FROM event_bookings AS events
    JOIN funnel_steps ON event_name = step
    LEFT JOIN hotel_aliases AS aliases ON alias_name = events.hotel_name
), counted AS (
    SELECT hotel_name, step_no, step, count(event_name) AS events
    FROM (SELECT DISTINCT hotel_name, unnest([1, 2, 3, 4]) AS step_no FROM located)
    JOIN funnel_steps USING (step_no)
    LEFT JOIN located USING (hotel_name, step_no)
    GROUP BY ALL
)
SELECT *, events / nullif(lag(events) OVER (PARTITION BY hotel_name ORDER BY step_no), 0) AS share_of_previous
FROM counted
