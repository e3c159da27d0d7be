-- A full reconciliation, with the final ledger standing in for the opening one.
WITH final_ledger AS (${ledger_upsert})
SELECT loanid, clienteid, importeaprobado, saldocontable, centrocosto, difference, mismatch, _merge
FROM (WITH contabilidad AS (SELECT *, NULL AS nota FROM final_ledger) ${reconciled_rows})
