-- Origination paired with the ledger. Null keys match and repeated keys multiply.
SELECT coalesce(o.loanid, l.loanid) AS loanid,
       coalesce(o.clienteid, l.clienteid) AS clienteid,
       o.fechadesembolso,
       coalesce(o.importeaprobado, 0) AS importeaprobado,
       o.riesgoasignado,
       o.nota AS nota_orig,
       l.fecha,
       coalesce(l.saldocontable, 0) AS saldocontable,
       l.centrocosto,
       l.nota AS nota_cont,
       CASE WHEN o.present AND l.present THEN 'both' WHEN o.present THEN 'left_only' ELSE 'right_only' END AS _merge,
       (coalesce(o.importeaprobado, 0)::DECIMAL(19, 2) - coalesce(l.saldocontable, 0))::DECIMAL(19, 2) AS difference,
       abs(difference) AS abs_difference,
       abs(difference) > 1000 AS mismatch,
       o.importeaprobado IS NULL OR l.saldocontable IS NULL AS lacks_amount
FROM (SELECT *, true AS present FROM originacion) o
FULL JOIN (SELECT *, true AS present FROM contabilidad) l
  ON o.loanid IS NOT DISTINCT FROM l.loanid AND o.clienteid IS NOT DISTINCT FROM l.clienteid
