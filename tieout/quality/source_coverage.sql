WITH o AS (SELECT loanid, count(*) AS n, sum(importeaprobado) AS amount FROM originacion GROUP BY loanid),
l AS (SELECT loanid, count(*) AS n, sum(saldocontable) AS amount FROM contabilidad GROUP BY loanid),
r AS (SELECT loanid, count(*) AS n, sum(ead) AS amount FROM riesgo GROUP BY loanid)
SELECT loanid, coalesce(o.n, 0) AS origination_rows, coalesce(l.n, 0) AS ledger_rows, coalesce(r.n, 0) AS risk_rows,
       coalesce(o.amount, 0) AS total_approved, coalesce(l.amount, 0) AS total_ledger,
       coalesce(r.amount, 0) AS total_ead
FROM o FULL JOIN l USING (loanid) FULL JOIN r USING (loanid)
WHERE loanid IS NOT NULL AND (o.n IS NULL OR l.n IS NULL OR r.n IS NULL)
