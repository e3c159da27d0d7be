WITH RECURSIVE ratings AS (
    SELECT dense_rank() OVER (ORDER BY run_date DESC) AS runs_back, loanid, max(pd) AS pd
    FROM riesgo_daily
    WHERE loanid IS NOT NULL AND NOT isnan(pd) AND pd BETWEEN 0 AND 1
    GROUP BY run_date, loanid
),
loans AS (SELECT *, ${pd_bucket_label} AS pd_bucket FROM ratings),
buckets AS (SELECT unnest(['[0-1%]', '(1-3%]', '(3-7%]', '(>7%)']) AS pd_bucket),
observed AS (
    SELECT earlier.pd_bucket AS origin, later.pd_bucket AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY earlier.pd_bucket) AS fraction
    FROM loans earlier JOIN loans later ON earlier.loanid = later.loanid AND earlier.runs_back = later.runs_back + 1
    GROUP BY earlier.pd_bucket, later.pd_bucket
),
transitions AS (
    SELECT * FROM observed
    UNION ALL
    SELECT pd_bucket, pd_bucket, (pd_bucket NOT IN (SELECT origin FROM observed))::DOUBLE FROM buckets
),
projection AS (
    SELECT 0 AS horizon, pd_bucket, (count(*) FILTER (runs_back = 1))::DOUBLE AS expected_loans
    FROM buckets LEFT JOIN loans USING (pd_bucket)
    GROUP BY pd_bucket
    UNION ALL
    SELECT horizon + 1, target, sum(expected_loans * fraction)
    FROM projection JOIN transitions ON pd_bucket = origin
    WHERE horizon < 20
    GROUP BY horizon, target
)
SELECT * FROM projection
