SELECT line_id, status, accepted[1]::BIGINT AS loanid, accepted[2]::DOUBLE AS pd, accepted[3]::DOUBLE AS lgd,
       accepted[4]::DECIMAL(18, 2) AS ead, accepted[5]::DECIMAL(18, 2) AS provision
FROM (${parsed_lines})
WHERE feed = 'riesgo' AND status <> 'empty'
