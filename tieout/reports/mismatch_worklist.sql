SELECT loanid, clienteid, centrocosto, abs_difference, risk_mismatch_score,
       rank() OVER (ORDER BY risk_mismatch_score DESC) AS portfolio_rank,
       rank() OVER (PARTITION BY centrocosto ORDER BY risk_mismatch_score DESC) AS center_rank
FROM (${enriched_rows})
WHERE mismatch
