SELECT clienteid, count(*) AS num_rows, count(DISTINCT loanid) AS num_distinct_loans,
       count(*) FILTER (mismatch) AS num_mismatches, sum(difference) AS net_difference,
       sum(abs_difference) AS total_abs_difference, abs(sum(difference)) <= 1000 AS offsetting
FROM (${reconciled_rows})
WHERE clienteid IS NOT NULL
GROUP BY clienteid
HAVING bool_or(mismatch)
