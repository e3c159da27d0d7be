WITH calendar AS (
    SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_date
    FROM (SELECT run_date FROM originacion_daily UNION SELECT run_date FROM contabilidad_daily)
),
approvals AS (
    SELECT run_date, loanid, clienteid, importeaprobado AS amount, NULL AS centrocosto FROM originacion_daily
    QUALIFY row_number() OVER (
        PARTITION BY run_date, loanid, clienteid
        ORDER BY fechadesembolso DESC NULLS LAST, importeaprobado DESC NULLS LAST) = 1
),
entries AS (
    SELECT run_date, loanid, clienteid, -saldocontable, centrocosto FROM contabilidad_daily
    QUALIFY row_number() OVER (
        PARTITION BY run_date, loanid, clienteid
        ORDER BY fecha DESC NULLS LAST, saldocontable DESC NULLS LAST, centrocosto DESC NULLS LAST) = 1
),
balances AS (
    SELECT run_date, loanid, clienteid, max(centrocosto) AS centrocosto, sum(amount) AS balance
    FROM (FROM approvals UNION ALL FROM entries)
    GROUP BY run_date, loanid, clienteid HAVING abs(sum(amount)) > 1000
),
moves AS (
    SELECT *, balance AS change FROM balances
    UNION ALL
    SELECT next_date, loanid, clienteid, centrocosto, 0, -balance
    FROM balances JOIN calendar USING (run_date) WHERE next_date IS NOT NULL
)
SELECT run_date, loanid, clienteid, centrocosto, sum(change)::DECIMAL(20, 2) AS amount,
       sum(balance)::DECIMAL(19, 2) AS suspense_balance
FROM moves GROUP BY run_date, loanid, clienteid, centrocosto HAVING sum(change) <> 0
