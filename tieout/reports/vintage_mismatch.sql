SELECT date_trunc('month', fechadesembolso)::DATE AS vintage, count(*) AS num_rows,
       count(*) FILTER (mismatch) AS num_mismatches, num_mismatches / num_rows AS mismatch_rate,
       sum(abs_difference) AS total_abs_difference, median((fecha - fechadesembolso)::DOUBLE) AS median_lag_days,
       count(*) FILTER (fecha < fechadesembolso) AS num_booked_early
FROM (${reconciled_rows})
GROUP BY vintage
