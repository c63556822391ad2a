-- uses: predicted_classes
SELECT model_name, count(*) AS visitors,
    avg(-ln(greatest(if(conversion = 1, score, 1 - score), 1e-15))) AS log_loss,
    avg((score - conversion) ** 2) AS brier_score
FROM predicted_classes
GROUP BY model_name
