SELECT ${kpi_measures}
FROM (${flagged_rows})
