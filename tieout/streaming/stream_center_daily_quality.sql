SELECT changed_at::DATE AS change_date, centrocosto, count(*) AS num_changes,
       count(*) FILTER (op = 'delete') AS num_deletes,
       count(*) FILTER (op <> 'delete' AND saldocontable < 0) AS num_negative_saldo,
       count(*) FILTER (op <> 'delete' AND saldocontable IS NULL) AS num_missing_saldo,
       count(*) FILTER (received_at::DATE > changed_at::DATE) AS num_late
FROM (SELECT DISTINCT * FROM ledger_changes)
GROUP BY change_date, centrocosto
