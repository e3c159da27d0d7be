WITH RECURSIVE passes AS (
    SELECT centrocosto, 0 AS pass, count(*) AS num_mismatches, list(abs_difference) AS remaining,
           0 AS num_rounds, NULL::DOUBLE AS threshold
    FROM (${enriched_rows})
    WHERE mismatch
    GROUP BY centrocosto
    UNION ALL
    SELECT centrocosto, pass + 1, num_mismatches, list_filter(remaining, lambda value: value::DOUBLE <= next_limit),
           num_rounds + (list_max(remaining)::DOUBLE > next_limit)::INT, next_limit
    FROM (SELECT *, list_avg(remaining) + 3 * coalesce(list_stddev_samp(remaining), 0) AS next_limit
          FROM passes
          WHERE pass = num_rounds AND pass < 10)
)
SELECT centrocosto, num_mismatches, num_rounds, num_mismatches - len(remaining) AS num_outliers, threshold
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY centrocosto)
