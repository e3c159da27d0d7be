WITH calendar AS (${risk_calendar}),
ratings AS (
    SELECT run_date, next_date, loanid, max(coalesce(if(isnan(pd), NULL, pd), 0)) AS pd
    FROM riesgo_daily JOIN calendar USING (run_date)
    WHERE loanid IS NOT NULL
    GROUP BY run_date, next_date, loanid
),
loans AS (SELECT *, ${pd_bucket_label} AS pd_bucket FROM ratings),
moves AS (
    SELECT coalesce(later.run_date, earlier.next_date) AS run_date,
           CASE WHEN earlier.loanid IS NULL THEN 'absent' ELSE earlier.pd_bucket END AS from_bucket,
           CASE WHEN later.loanid IS NULL THEN 'absent' ELSE later.pd_bucket END AS to_bucket
    FROM loans earlier
    FULL JOIN loans later ON earlier.next_date = later.run_date AND earlier.loanid = later.loanid
)
SELECT run_date, from_bucket, to_bucket, count(*) AS num_loans,
       count(*) / sum(count(*)) OVER (PARTITION BY run_date, from_bucket) AS from_share
FROM moves JOIN calendar USING (run_date)
WHERE previous_date IS NOT NULL
GROUP BY run_date, from_bucket, to_bucket
