-- Each feed's accepted lines stand in for the table of its name.
WITH originacion AS (SELECT *, NULL AS nota FROM (${load_origination_csv}) WHERE status = 'ok'),
contabilidad AS (SELECT *, NULL AS nota FROM (${load_ledger_csv}) WHERE status = 'ok'),
riesgo AS (SELECT * FROM (${load_risk_csv}) WHERE status = 'ok')
${summary_metrics}
