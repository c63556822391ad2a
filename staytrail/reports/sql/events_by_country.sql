-- uses: event_traits
WITH ranked AS (
    SELECT country, count(*) AS events, row_number() OVER (ORDER BY country IS NULL, count(*) DESC, country) AS place
    FROM event_traits
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY country
)
SELECT if(place <= 10 AND country IS NOT NULL, country, 'Other') AS country_bucket, sum(events)::BIGINT AS events
FROM ranked
GROUP BY ALL
