SELECT line_id, status, accepted[1]::BIGINT AS loanid, accepted[2]::BIGINT AS clienteid,
       accepted[3]::DATE AS fechadesembolso, accepted[4]::DECIMAL(18, 2) AS importeaprobado,
       accepted[5] AS riesgoasignado
FROM (${parsed_lines})
WHERE feed = 'originacion' AND status <> 'empty'
