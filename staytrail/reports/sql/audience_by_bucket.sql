-- uses: build_users
WITH ranked AS (
    SELECT dimension, value, count(*) AS visitors, sum(num_events) AS events,
        row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value) AS place
    FROM (UNPIVOT build_users ON country, brand INTO NAME dimension VALUE value)
    GROUP BY dimension, value
)
SELECT dimension, if(place <= if(dimension = 'country', 10, 15), value, 'Other') AS bucket,
    sum(ranked.visitors)::BIGINT AS visitors, sum(events) / sum(ranked.visitors) AS mean_events
FROM ranked
GROUP BY ALL
