SELECT loanid, clienteid, fechadesembolso, importeaprobado, count(ledger_loanid) OVER approval AS num_candidates,
       ledger_loanid, fecha, saldocontable, abs_difference
FROM (${orphan_candidate_pairs})
WINDOW approval AS (PARTITION BY loanid, clienteid, fechadesembolso, importeaprobado)
QUALIFY row_number() OVER (approval ORDER BY abs_difference, fecha, ledger_loanid, saldocontable) = 1
