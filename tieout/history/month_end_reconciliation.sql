-- Rebuilds the ledger and reconciles it in full for every close.
WITH closes AS (
    SELECT month_end, unnest(['known', 'restated']) AS basis
    FROM (SELECT DISTINCT last_day(changed_at::DATE) AS month_end FROM ledger_changes)
)
SELECT month_end, basis, totals.*
FROM closes, LATERAL (
    WITH winners AS (
        SELECT * FROM ledger_changes
        WHERE changed_at::DATE <= month_end AND (basis = 'restated' OR received_at::DATE <= month_end)
        QUALIFY row_number() OVER (PARTITION BY loanid, clienteid ORDER BY changed_at DESC, change_id DESC) = 1
    ),
    ledger AS (
        SELECT loanid, clienteid, saldocontable FROM winners WHERE op <> 'delete'
        UNION ALL
        SELECT loanid, clienteid, saldocontable
        FROM contabilidad l
        WHERE NOT EXISTS (SELECT 1 FROM winners w
                          WHERE l.loanid IS NOT DISTINCT FROM w.loanid AND l.clienteid IS NOT DISTINCT FROM w.clienteid)
    ),
    paired AS (
        SELECT saldocontable, abs(coalesce(importeaprobado, 0)::DECIMAL(19, 2) - coalesce(saldocontable, 0)) AS gap
        FROM originacion o
        FULL JOIN ledger l ON o.loanid IS NOT DISTINCT FROM l.loanid AND o.clienteid IS NOT DISTINCT FROM l.clienteid
    )
    SELECT count(*) AS num_rows, count(*) FILTER (gap > 1000) AS num_mismatches,
           coalesce(sum(saldocontable), 0) AS total_ledger, coalesce(sum(gap), 0) AS total_abs_difference
    FROM paired
) AS totals
