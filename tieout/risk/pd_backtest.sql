-- The AUC follows from the mid-ranks of the defaulted loans, as in the Mann-Whitney test.
WITH loans AS (SELECT *, unnest([${pd_bucket_label}, 'all']) AS pd_bucket FROM (${rated_outcomes})),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY pd_bucket ORDER BY pd)
              + (count(*) OVER (PARTITION BY pd_bucket, pd) - 1) / 2 AS mid_rank
    FROM loans
)
SELECT pd_bucket, count(*) AS num_loans, count(*) FILTER (is_default) AS num_defaults,
       num_defaults / num_loans AS default_rate, avg(pd) AS mean_pd,
       (sum(mid_rank) FILTER (is_default) - num_defaults * (num_defaults + 1) / 2)
           / nullif(num_defaults * (num_loans - num_defaults), 0) AS auc
FROM ranked
GROUP BY pd_bucket
