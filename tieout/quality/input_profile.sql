WITH o AS (SELECT COLUMNS(* EXCLUDE nota)::VARCHAR FROM originacion),
l AS (SELECT COLUMNS(* EXCLUDE nota)::VARCHAR FROM contabilidad),
-- Adding zero turns -0.0 into 0.0 before the rates become text.
r AS (SELECT COLUMNS(*)::VARCHAR
      FROM (SELECT * REPLACE (if(isnan(pd), NULL, pd) + 0.0 AS pd, if(isnan(lgd), NULL, lgd) + 0.0 AS lgd)
            FROM riesgo)),
counts AS (
    SELECT source, column_name, value, count(*) AS n
    FROM (SELECT 'originacion' AS source, * FROM o UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
          UNION ALL SELECT 'contabilidad', * FROM l UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
          UNION ALL SELECT 'riesgo', * FROM r UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    GROUP BY source, column_name, value
)
SELECT source, column_name, coalesce(sum(n), 0)::BIGINT AS num_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS num_missing, count(value) AS num_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT feed AS source, unnest(required) AS column_name FROM (${required_columns}))
LEFT JOIN counts USING (source, column_name)
GROUP BY source, column_name
