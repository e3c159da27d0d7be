SELECT loanid, clienteid, importeaprobado, saldocontable, _merge, difference, abs_difference, mismatch
FROM (${reconciled_rows})
