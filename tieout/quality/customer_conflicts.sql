WITH o AS (SELECT loanid, list(DISTINCT clienteid ORDER BY clienteid) AS customers FROM originacion GROUP BY loanid),
l AS (SELECT loanid, list(DISTINCT clienteid ORDER BY clienteid) AS customers FROM contabilidad GROUP BY loanid)
SELECT loanid, clienteid, count(*) FILTER (approved) AS origination_rows, count(*) FILTER (NOT approved) AS ledger_rows
FROM (SELECT loanid, clienteid, true AS approved FROM originacion
      UNION ALL SELECT loanid, clienteid, false FROM contabilidad)
WHERE loanid IN (SELECT loanid FROM o JOIN l USING (loanid) WHERE o.customers IS DISTINCT FROM l.customers)
GROUP BY loanid, clienteid
