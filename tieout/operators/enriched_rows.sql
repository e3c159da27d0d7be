-- The reconciled rows with risk figures, PD bucket and score.
WITH reconciled AS (${reconciled_rows}),
risk AS (SELECT * REPLACE (if(isnan(pd), NULL, pd) AS pd, if(isnan(lgd), NULL, lgd) AS lgd) FROM riesgo)
SELECT reconciled.*, pd, lgd, ead, provision,
       ${pd_bucket_label} AS pd_bucket,
       coalesce(pd, 0) * coalesce(lgd, 0) * abs_difference::DOUBLE AS risk_mismatch_score
FROM reconciled
LEFT JOIN risk ON reconciled.loanid IS NOT DISTINCT FROM risk.loanid
