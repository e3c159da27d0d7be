SELECT change_id, c.loanid, c.clienteid, centrocosto, changed_at,
       abs(coalesce(importeaprobado, 0)::DECIMAL(19, 2) - coalesce(saldocontable, 0))::DECIMAL(19, 2) AS abs_difference,
       coalesce(if(isnan(pd), NULL, pd), 0) * coalesce(if(isnan(lgd), NULL, lgd), 0)
           * abs_difference::DOUBLE AS risk_mismatch_score
FROM (SELECT DISTINCT * FROM ledger_changes WHERE op <> 'delete') c
LEFT JOIN originacion o ON c.loanid IS NOT DISTINCT FROM o.loanid AND c.clienteid IS NOT DISTINCT FROM o.clienteid
LEFT JOIN riesgo r ON c.loanid IS NOT DISTINCT FROM r.loanid
WHERE abs_difference > 1000
