-- uses: score_thresholds
WITH steps AS (
    SELECT model_name, threshold, true_positives + false_positives AS flagged,
        true_positives / flagged AS "precision", tpr AS recall,
        tpr - lag(tpr, 1, 0) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS rise
    FROM score_thresholds
)
SELECT * EXCLUDE (rise), sum(rise * "precision") OVER (PARTITION BY model_name) AS average_precision FROM steps
