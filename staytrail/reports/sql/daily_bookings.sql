-- uses: stay_days
SELECT stay_day, count(*) AS bookings FROM stay_days WHERE fact = 'purchase' GROUP BY ALL
