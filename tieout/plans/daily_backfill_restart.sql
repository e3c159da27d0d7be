SELECT run_date, ${kpi_measures}
FROM (${daily_flagged_rows})
GROUP BY run_date
