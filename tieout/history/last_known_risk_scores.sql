WITH dated AS (
    SELECT run_date, loanid, clienteid, abs_difference,
           (SELECT max(r.run_date) FROM riesgo_daily r
            WHERE r.loanid IS NOT DISTINCT FROM m.loanid AND r.run_date <= m.run_date) AS risk_date
    FROM (${daily_reconciled_rows}) m WHERE mismatch
),
risk AS (SELECT * REPLACE (if(isnan(pd), NULL, pd) AS pd, if(isnan(lgd), NULL, lgd) AS lgd) FROM riesgo_daily)
SELECT dated.*, (dated.run_date - risk_date)::INTEGER AS risk_age_days, pd, lgd,
       coalesce(pd, 0) * coalesce(lgd, 0) * abs_difference::DOUBLE AS risk_mismatch_score
FROM dated LEFT JOIN risk ON risk.run_date = risk_date AND risk.loanid IS NOT DISTINCT FROM dated.loanid
