WITH o AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM originacion),
l AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM contabilidad),
r AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM riesgo),
joined AS (
    SELECT o.row_id AS o_id, l.row_id AS l_id, r.row_id AS r_id
    FROM o
    FULL JOIN l ON o.loanid IS NOT DISTINCT FROM l.loanid AND o.clienteid IS NOT DISTINCT FROM l.clienteid
    LEFT JOIN r ON coalesce(o.loanid, l.loanid) IS NOT DISTINCT FROM r.loanid
),
traced AS (
    SELECT 'originacion' AS source, importeaprobado AS amount,
           (SELECT count(*) FROM joined WHERE o_id = row_id) AS appearances FROM o
    UNION ALL SELECT 'contabilidad', saldocontable, (SELECT count(*) FROM joined WHERE l_id = row_id) FROM l
    UNION ALL SELECT 'riesgo', ead, (SELECT count(*) FROM joined WHERE r_id = row_id) FROM r
)
SELECT source, count(appearances) AS input_rows, coalesce(sum(amount), 0) AS input_total,
       coalesce(sum(appearances), 0)::BIGINT AS output_rows, coalesce(sum(amount * appearances), 0) AS output_total,
       count(*) FILTER (appearances = 0) AS dropped_rows, count(*) FILTER (appearances > 1) AS multiplied_rows
FROM (VALUES ('originacion'), ('contabilidad'), ('riesgo')) AS sources(source)
LEFT JOIN traced USING (source)
GROUP BY source
