-- Whether an enriched row fails any quality check.
(pd IS NULL OR lgd IS NULL OR ead IS NULL OR provision IS NULL OR centrocosto IS NULL
 OR saldocontable < 0 OR importeaprobado < 0 OR provision < 0)
