-- uses: stay_days
SELECT fact, stay_day, count(*) AS requests FROM stay_days WHERE fact <> 'purchase' GROUP BY ALL
