SELECT grouping(centrocosto) = 1 AS all_centers, grouping(riesgoasignado) = 1 AS all_grades,
       grouping(pd_bucket) = 1 AS all_buckets, centrocosto, riesgoasignado, pd_bucket,
       count(*) AS num_rows, count(*) FILTER (mismatch) AS num_mismatches,
       count(DISTINCT loanid) AS num_distinct_loans, sum(abs_difference) AS total_abs_difference
FROM (${enriched_rows})
GROUP BY CUBE (centrocosto, riesgoasignado, pd_bucket)
HAVING count(*) > 0
