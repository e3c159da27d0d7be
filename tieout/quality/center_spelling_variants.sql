WITH spellings AS (
    SELECT centrocosto, trim(regexp_replace(strip_accents(lower(centrocosto)), '\s+', ' ', 'g')) AS folded,
           count(*) AS num_rows, coalesce(sum(saldocontable), 0) AS total_ledger
    FROM contabilidad
    GROUP BY centrocosto
)
SELECT centrocosto, first(centrocosto) OVER (PARTITION BY folded ORDER BY num_rows DESC, centrocosto) AS usual_spelling,
       num_rows, total_ledger
FROM spellings
WHERE folded <> ''
QUALIFY centrocosto <> usual_spelling
