WITH enriched AS (${enriched_rows}),
tolerances AS (SELECT unnest([0, 100, 500, 1000, 5000, 20000])::BIGINT AS tolerance_amount)
SELECT tolerance_amount,
       count(abs_difference) AS num_mismatches,
       count(DISTINCT loanid) AS num_distinct_loans,
       coalesce(sum(abs_difference), 0) AS flagged_difference,
       (SELECT coalesce(sum(abs_difference), 0) FROM enriched) - flagged_difference AS tolerated_difference
FROM tolerances
LEFT JOIN enriched ON abs_difference > tolerance_amount
GROUP BY tolerance_amount
