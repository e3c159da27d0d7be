-- The daily extracts of both books, paired within each run date.
SELECT coalesce(o.run_date, l.run_date) AS run_date,
       coalesce(o.loanid, l.loanid) AS loanid,
       coalesce(o.clienteid, l.clienteid) AS clienteid,
       coalesce(o.importeaprobado, 0) AS importeaprobado,
       coalesce(l.saldocontable, 0) AS saldocontable,
       l.centrocosto,
       CASE WHEN l.run_date IS NULL THEN 'left_only'
            WHEN o.run_date IS NULL THEN 'right_only'
            ELSE 'both' END AS _merge,
       (coalesce(o.importeaprobado, 0)::DECIMAL(19, 2) - coalesce(l.saldocontable, 0))::DECIMAL(19, 2) AS difference,
       abs(difference) AS abs_difference,
       abs(difference) > 1000 AS mismatch
FROM originacion_daily o
FULL JOIN contabilidad_daily l
  ON o.run_date = l.run_date AND o.loanid IS NOT DISTINCT FROM l.loanid AND o.clienteid IS NOT DISTINCT FROM l.clienteid
