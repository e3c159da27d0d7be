-- Each step accepts every customer's first remaining pair and strikes the pairs that share an orphan with it.
WITH RECURSIVE steps AS (
    SELECT list(pair ORDER BY abs_difference, loanid, fechadesembolso, importeaprobado, ledger_loanid, fecha,
                saldocontable) AS pairs
    FROM (${orphan_candidate_pairs}) AS pair
    WHERE ledger_loanid IS NOT NULL
    GROUP BY clienteid
    UNION ALL
    SELECT list_filter(pairs, lambda p:
               (p.loanid, p.fechadesembolso, p.importeaprobado)
                   <> (pairs[1].loanid, pairs[1].fechadesembolso, pairs[1].importeaprobado)
               AND (p.ledger_loanid, p.fecha, p.saldocontable)
                   <> (pairs[1].ledger_loanid, pairs[1].fecha, pairs[1].saldocontable))
    FROM steps
    WHERE len(pairs) > 1
)
SELECT unnest(pairs[1]) FROM steps WHERE len(pairs) > 0
