-- The nine KPIs over flagged rows, as a select list.
count(DISTINCT loanid) AS total_loans,
count(*) FILTER (mismatch) AS num_mismatches,
coalesce(num_mismatches / nullif(total_loans, 0), 0) AS pct_mismatches,
count(*) FILTER (anomaly) AS num_anomalies,
coalesce(sum(importeaprobado), 0)::DOUBLE AS total_approved,
coalesce(sum(saldocontable), 0)::DOUBLE AS total_ledger,
coalesce(sum(abs_difference), 0)::DOUBLE AS total_abs_difference,
count(*) FILTER (${has_quality_issue}) AS num_quality_issues,
coalesce(num_quality_issues / nullif(total_loans, 0), 0) AS pct_quality_issues
