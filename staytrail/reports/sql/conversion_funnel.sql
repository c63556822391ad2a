-- uses: funnel_steps
SELECT step_no, step, count(event_name) AS events,
    count(event_name) / nullif(lag(count(event_name)) OVER (ORDER BY step_no), 0) AS share_of_previous
FROM funnel_steps
LEFT JOIN web_events ON event_name = step
GROUP BY step_no, step
