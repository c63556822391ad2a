-- uses: predicted_classes
SELECT model_name, conversion, prediction, count(score) AS visitors
FROM (
    SELECT DISTINCT model_name, unnest([0, 0, 1, 1]) AS conversion, unnest([0, 1, 0, 1]) AS prediction
    FROM predicted_classes
)
LEFT JOIN predicted_classes USING (model_name, conversion, prediction)
GROUP BY ALL
