SELECT centrocosto,
       CASE WHEN ead IS NULL THEN 'no_ead'
            WHEN abs(ead - importeaprobado) <= 1000 AND abs(ead - saldocontable) <= 1000 THEN 'both'
            WHEN abs(ead - importeaprobado) <= 1000 THEN 'origination'
            WHEN abs(ead - saldocontable) <= 1000 THEN 'ledger'
            ELSE 'neither' END AS agrees_with,
       count(*) AS num_rows, sum(abs_difference) AS total_abs_difference
FROM (${enriched_rows})
WHERE mismatch
GROUP BY centrocosto, agrees_with
