-- The daily reconciled rows with risk figures and each date's own anomaly flag.
WITH reconciled AS (${daily_reconciled_rows}),
risk AS (SELECT * REPLACE (if(isnan(pd), NULL, pd) AS pd, if(isnan(lgd), NULL, lgd) AS lgd) FROM riesgo_daily),
enriched AS (
    SELECT reconciled.*, pd, lgd, ead, provision
    FROM reconciled
    LEFT JOIN risk ON reconciled.run_date = risk.run_date AND reconciled.loanid IS NOT DISTINCT FROM risk.loanid
)
SELECT *,
       abs_difference::DOUBLE > quantile_cont(abs_difference::DOUBLE, 0.99) OVER (PARTITION BY run_date) AS anomaly,
       coalesce(pd, 0) * coalesce(lgd, 0) * abs_difference::DOUBLE AS risk_mismatch_score
FROM enriched
