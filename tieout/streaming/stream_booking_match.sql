SELECT o.loanid, o.clienteid, fechadesembolso, coalesce(o.importeaprobado, 0) AS importeaprobado,
       fecha, coalesce(l.saldocontable, 0) AS saldocontable, fecha IS NOT NULL AS booked,
       abs(coalesce(o.importeaprobado, 0)::DECIMAL(19, 2) - coalesce(l.saldocontable, 0)) > 1000 AS mismatch
FROM originacion o
LEFT JOIN contabilidad l
  ON o.loanid IS NOT DISTINCT FROM l.loanid AND o.clienteid IS NOT DISTINCT FROM l.clienteid
 AND fecha - fechadesembolso BETWEEN 0 AND 30
