-- uses: predicted_classes
WITH shares AS (
    SELECT model_name, count(*) AS visitors, avg((conversion = prediction)::INTEGER) AS accuracy,
        if(var_pop(conversion) * var_pop(prediction) > 0, corr(conversion, prediction), 0) AS matthews,
        avg(conversion) * avg(prediction) + avg(1 - conversion) * avg(1 - prediction) AS chance
    FROM predicted_classes
    GROUP BY model_name
)
SELECT * EXCLUDE (chance), (accuracy - chance) / nullif(1 - chance, 0) AS kappa FROM shares
