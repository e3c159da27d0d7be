-- Each distinct change with its gap from the key's greatest approved amount.
SELECT c.*, abs(coalesce(approved, 0)::DECIMAL(19, 2)
                - if(op = 'delete', 0, coalesce(saldocontable, 0)))::DECIMAL(19, 2) AS gap
FROM (SELECT DISTINCT * FROM ledger_changes) c
LEFT JOIN (SELECT loanid, clienteid, max(importeaprobado) AS approved FROM originacion GROUP BY loanid, clienteid) o
  ON c.loanid IS NOT DISTINCT FROM o.loanid AND c.clienteid IS NOT DISTINCT FROM o.clienteid
