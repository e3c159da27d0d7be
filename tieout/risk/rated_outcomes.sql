-- Each loan with an outcome and a valid PD, under its highest one.
SELECT loanid, max(pd) AS pd, defaulted = 1 AS is_default
FROM riesgo JOIN loan_outcomes USING (loanid)
WHERE NOT isnan(pd) AND pd BETWEEN 0 AND 1
GROUP BY loanid, defaulted
