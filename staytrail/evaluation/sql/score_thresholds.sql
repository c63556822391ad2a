-- uses: predicted_classes
SELECT DISTINCT model_name, score AS threshold,
    (sum(conversion) OVER at_or_above)::BIGINT AS true_positives,
    (sum(1 - conversion) OVER at_or_above)::BIGINT AS false_positives,
    true_positives / nullif(sum(conversion) OVER (PARTITION BY model_name), 0) AS tpr,
    false_positives / nullif(sum(1 - conversion) OVER (PARTITION BY model_name), 0) AS fpr
FROM predicted_classes
WINDOW at_or_above AS (PARTITION BY model_name ORDER BY score DESC)
