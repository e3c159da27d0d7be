-- Every orphan approval with each of its candidate entries, or with nulls if it has none.
WITH approvals AS (
    SELECT DISTINCT loanid, clienteid, fechadesembolso, importeaprobado
    FROM originacion ANTI JOIN contabilidad USING (loanid, clienteid)
    WHERE loanid IS NOT NULL AND clienteid IS NOT NULL AND fechadesembolso IS NOT NULL AND importeaprobado IS NOT NULL
),
entries AS (
    SELECT DISTINCT loanid, clienteid, fecha, saldocontable
    FROM contabilidad ANTI JOIN originacion USING (loanid, clienteid)
    WHERE loanid IS NOT NULL
)
SELECT a.*, e.loanid AS ledger_loanid, e.fecha, e.saldocontable,
       abs(a.importeaprobado::DECIMAL(19, 2) - e.saldocontable)::DECIMAL(19, 2) AS abs_difference
FROM approvals a
LEFT JOIN entries e
  ON a.clienteid = e.clienteid
 AND abs(a.importeaprobado::DECIMAL(19, 2) - e.saldocontable) <= 1000
 AND e.fecha - a.fechadesembolso BETWEEN 0 AND 30
