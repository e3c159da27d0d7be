WITH states AS (
    SELECT run_date, dense_rank() OVER (ORDER BY run_date) AS run_number, loanid, clienteid,
           list_sort(list((fecha, saldocontable, centrocosto))) AS content,
           count(*) AS num_rows, sum(saldocontable) AS balance
    FROM contabilidad_daily
    GROUP BY run_date, loanid, clienteid
)
SELECT calendar.run_date, coalesce(later.loanid, earlier.loanid) AS loanid,
       coalesce(later.clienteid, earlier.clienteid) AS clienteid,
       CASE WHEN earlier.num_rows IS NULL THEN 'inserted'
            WHEN later.num_rows IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind,
       coalesce(earlier.num_rows, 0) AS rows_before, coalesce(later.num_rows, 0) AS rows_after,
       coalesce(later.balance, 0) - coalesce(earlier.balance, 0) AS balance_change
FROM states earlier
FULL JOIN states later
  ON earlier.run_number + 1 = later.run_number
 AND earlier.loanid IS NOT DISTINCT FROM later.loanid AND earlier.clienteid IS NOT DISTINCT FROM later.clienteid
JOIN (SELECT DISTINCT run_number, run_date FROM states WHERE run_number > 1) AS calendar
  ON calendar.run_number = coalesce(later.run_number, earlier.run_number + 1)
WHERE earlier.content IS DISTINCT FROM later.content
