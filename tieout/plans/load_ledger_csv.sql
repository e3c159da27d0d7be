SELECT line_id, status, accepted[1]::BIGINT AS loanid, accepted[2]::BIGINT AS clienteid,
       accepted[3]::DATE AS fecha, accepted[4]::DECIMAL(18, 2) AS saldocontable, accepted[5] AS centrocosto
FROM (${parsed_lines})
WHERE feed = 'contabilidad' AND status <> 'empty'
