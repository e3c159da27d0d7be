-- The ledger after all changes.
WITH winners AS (
    SELECT * FROM ledger_changes
    QUALIFY row_number() OVER (PARTITION BY loanid, clienteid ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT loanid, clienteid, fecha, saldocontable, centrocosto, change_id FROM winners WHERE op <> 'delete'
UNION ALL
SELECT loanid, clienteid, fecha, saldocontable, centrocosto, NULL
FROM contabilidad l
ANTI JOIN winners w ON l.loanid IS NOT DISTINCT FROM w.loanid AND l.clienteid IS NOT DISTINCT FROM w.clienteid
