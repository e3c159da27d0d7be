SELECT loanid, clienteid, fechadesembolso, importeaprobado, fecha, saldocontable, difference, abs_difference,
       mismatch, anomaly, risk_mismatch_score, riesgoasignado, pd, lgd, ead, provision, centrocosto, pd_bucket, _merge
FROM (${flagged_rows})
