-- uses: predicted_classes
WITH classes AS (
    SELECT model_name, label::VARCHAR AS line,
        coalesce(avg((conversion = label)::INTEGER) FILTER (prediction = label), 0) AS "precision",
        coalesce(avg((prediction = label)::INTEGER) FILTER (conversion = label), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (conversion = label) AS support,
        avg((conversion = prediction)::INTEGER) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS label FROM predicted_classes)
    GROUP BY model_name, label
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes
GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes
GROUP BY model_name
