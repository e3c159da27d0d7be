WITH valid AS (
    SELECT run_date, pd, ${pd_bucket_label} AS pd_bucket FROM riesgo_daily WHERE NOT isnan(pd) AND pd BETWEEN 0 AND 1
),
baseline AS (SELECT * FROM valid WHERE run_date = (SELECT min(run_date) FROM valid)),
later AS (SELECT * FROM valid WHERE run_date > (SELECT min(run_date) FROM valid)),
-- Each later date's rows together with the baseline's.
pooled AS (
    SELECT run_date, pd, pd_bucket, 1 AS own FROM later
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT run_date) FROM later)), pd, pd_bucket, 0 FROM baseline
),
sizes AS (SELECT run_date, sum(own)::BIGINT AS num_rows, sum(1 - own) AS baseline_rows FROM pooled GROUP BY run_date),
gaps AS (
    SELECT run_date, abs(sum(own) OVER up_to / num_rows - sum(1 - own) OVER up_to / baseline_rows) AS gap
    FROM pooled JOIN sizes USING (run_date)
    WINDOW up_to AS (PARTITION BY run_date ORDER BY pd)
),
shares AS (
    SELECT run_date, (coalesce(sum(own), 0) + 0.5)::DOUBLE / (num_rows + 2) AS own_share,
           (coalesce(sum(1 - own), 0) + 0.5)::DOUBLE / (baseline_rows + 2) AS baseline_share
    FROM (SELECT *, unnest(['[0-1%]', '(1-3%]', '(3-7%]', '(>7%)']) AS pd_bucket FROM sizes)
    LEFT JOIN pooled USING (run_date, pd_bucket)
    GROUP BY run_date, pd_bucket, num_rows, baseline_rows
)
SELECT run_date, num_rows,
       (SELECT sum((own_share - baseline_share) * ln(own_share / baseline_share))
        FROM shares WHERE shares.run_date = sizes.run_date) AS stability_index,
       (SELECT max(gap) FROM gaps WHERE gaps.run_date = sizes.run_date) AS max_cdf_gap
FROM sizes
