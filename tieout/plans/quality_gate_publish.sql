SELECT loanid, clienteid, centrocosto, difference,
       if(${has_quality_issue}, 'quarantine', 'published') AS destination,
       concat_ws(',', if(missing_pd, 'missing_pd', NULL),
                      if(missing_lgd, 'missing_lgd', NULL),
                      if(missing_ead, 'missing_ead', NULL),
                      if(negative_saldo, 'negative_saldo', NULL),
                      if(negative_importe_aprobado, 'negative_importe_aprobado', NULL),
                      if(inconsistent_provision, 'inconsistent_provision', NULL),
                      if(missing_centro_costo, 'missing_centro_costo', NULL)) AS reasons
FROM (SELECT *, ${quality_flags} FROM (${enriched_rows}))
