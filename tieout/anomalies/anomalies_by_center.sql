SELECT loanid, clienteid, centrocosto, abs_difference,
       quantile_cont(abs_difference::DOUBLE, 0.99) OVER (PARTITION BY centrocosto) AS center_threshold,
       anomaly AS portfolio_anomaly
FROM (${flagged_rows})
QUALIFY abs_difference::DOUBLE > center_threshold
