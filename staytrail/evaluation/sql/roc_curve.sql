-- uses: score_thresholds
WITH strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER falling) * (tpr + lag(tpr, 1, 0) OVER falling) / 2 AS area
    FROM score_thresholds
    WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
)
SELECT * EXCLUDE (area), sum(area) OVER (PARTITION BY model_name) AS auc FROM strips
