-- The seven quality flags of an enriched row, as a select list.
pd IS NULL AS missing_pd,
lgd IS NULL AS missing_lgd,
ead IS NULL AS missing_ead,
saldocontable < 0 AS negative_saldo,
importeaprobado < 0 AS negative_importe_aprobado,
provision IS NULL OR provision < 0 AS inconsistent_provision,
centrocosto IS NULL AS missing_centro_costo
