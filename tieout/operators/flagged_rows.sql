-- The enriched rows with the portfolio-wide anomaly flag.
WITH enriched AS (${enriched_rows})
SELECT *, abs_difference::DOUBLE > (SELECT quantile_cont(abs_difference::DOUBLE, 0.99) FROM enriched) AS anomaly
FROM enriched
