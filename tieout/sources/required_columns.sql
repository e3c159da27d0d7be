-- The columns that each feed must have, in table order.
SELECT * FROM (VALUES
    ('originacion', ['loanid', 'clienteid', 'fechadesembolso', 'importeaprobado', 'riesgoasignado']),
    ('contabilidad', ['loanid', 'clienteid', 'fecha', 'saldocontable', 'centrocosto']),
    ('riesgo', ['loanid', 'pd', 'lgd', 'ead', 'provision'])
) AS feeds(feed, required)
