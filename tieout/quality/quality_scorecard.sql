WITH checked AS (
    SELECT centrocosto, ${quality_flags}, anomaly AS outlier,
           coalesce(loanid IN (SELECT loanid FROM (${duplicate_loans})), false) AS duplicate_loanid
    FROM (${flagged_rows})
)
SELECT centrocosto, check_name, count(*) AS num_rows, count(*) FILTER (failed) AS num_failed,
       num_failed / num_rows AS failed_share
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE centrocosto) INTO NAME check_name VALUE failed)
GROUP BY centrocosto, check_name
