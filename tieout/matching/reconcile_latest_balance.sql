WITH o AS (
    SELECT *, count(*) OVER (PARTITION BY loanid, clienteid) AS n FROM originacion
    QUALIFY row_number() OVER (
        PARTITION BY loanid, clienteid ORDER BY fechadesembolso DESC NULLS LAST, importeaprobado DESC NULLS LAST) = 1
),
l AS (
    SELECT *, count(*) OVER (PARTITION BY loanid, clienteid) AS n FROM contabilidad
    QUALIFY row_number() OVER (
        PARTITION BY loanid, clienteid ORDER BY fecha DESC NULLS LAST, saldocontable DESC NULLS LAST) = 1
)
SELECT coalesce(o.loanid, l.loanid) AS loanid, coalesce(o.clienteid, l.clienteid) AS clienteid,
       o.fechadesembolso, coalesce(o.importeaprobado, 0) AS importeaprobado,
       l.fecha, coalesce(l.saldocontable, 0) AS saldocontable,
       (coalesce(o.importeaprobado, 0)::DECIMAL(19, 2) - coalesce(l.saldocontable, 0))::DECIMAL(19, 2) AS difference,
       abs(difference) > 1000 AS mismatch,
       CASE WHEN l.n IS NULL THEN 'left_only' WHEN o.n IS NULL THEN 'right_only' ELSE 'both' END AS _merge,
       coalesce(o.n - 1, 0) + coalesce(l.n - 1, 0) AS num_superseded
FROM o
FULL JOIN l ON o.loanid IS NOT DISTINCT FROM l.loanid AND o.clienteid IS NOT DISTINCT FROM l.clienteid
