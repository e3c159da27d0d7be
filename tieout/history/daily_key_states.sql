-- Each key on each run date on which it occurs.
SELECT run_date, dense_rank() OVER (ORDER BY run_date) AS run_number, loanid, clienteid,
       bool_or(mismatch) AS is_open, max(abs_difference) AS max_abs_difference
FROM (${daily_reconciled_rows})
GROUP BY run_date, loanid, clienteid
