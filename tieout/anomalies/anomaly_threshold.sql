WITH amounts AS (SELECT abs_difference::DOUBLE AS amount FROM (${enriched_rows})),
levels AS (
    SELECT unnest([0.5, 0.9, 0.95, 0.99, 0.999])::DOUBLE AS quantile_level,
           unnest(quantile_cont(amount, [0.5, 0.9, 0.95, 0.99, 0.999])) AS threshold,
           count(*) AS num_rows
    FROM amounts
)
SELECT *, (SELECT count(*) FROM amounts WHERE amount > threshold) AS num_anomalies
FROM levels
