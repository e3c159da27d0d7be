SELECT loanid, ead, provision, pd * lgd * ead::DOUBLE AS expected_loss,
       expected_loss - coalesce(provision, 0)::DOUBLE AS shortfall
FROM riesgo
WHERE NOT isnan(pd) AND pd BETWEEN 0 AND 1 AND NOT isnan(lgd) AND lgd BETWEEN 0 AND 1 AND ead >= 0 AND shortfall > 1000
