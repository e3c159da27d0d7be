SELECT run_date, loanid, clienteid, centrocosto, _merge, difference, abs_difference, mismatch, anomaly,
       risk_mismatch_score
FROM (${daily_flagged_rows})
