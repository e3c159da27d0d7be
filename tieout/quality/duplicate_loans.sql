SELECT source, loanid, count(*) AS num_rows
FROM (SELECT 'originacion' AS source, loanid FROM originacion
      UNION ALL SELECT 'contabilidad', loanid FROM contabilidad
      UNION ALL SELECT 'riesgo', loanid FROM riesgo)
WHERE loanid IS NOT NULL
GROUP BY source, loanid
HAVING count(*) > 1
