-- The run dates of the daily risk extracts, each with its neighbours.
SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date,
       lead(run_date) OVER (ORDER BY run_date) AS next_date, row_number() OVER (ORDER BY run_date) AS run_number
FROM riesgo_daily
GROUP BY run_date
