WITH RECURSIVE sent AS (
    SELECT run_date, 1 AS feed FROM originacion_daily
    UNION ALL SELECT run_date, 2 FROM contabilidad_daily
    UNION ALL SELECT run_date, 3 FROM riesgo_daily
),
deliveries AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS turn,
           [count(*) FILTER (feed = 1), count(*) FILTER (feed = 2), count(*) FILTER (feed = 3)] AS counts
    FROM sent GROUP BY run_date
),
audits (turn, run_date, failed, published_date, usual) AS (
    SELECT 0::BIGINT, NULL::DATE, NULL::VARCHAR[], NULL::DATE, NULL::BIGINT[]
    UNION ALL
    SELECT turn, run_date, failed, if(len(failed) = 0, run_date, published_date), if(len(failed) = 0, counts, usual)
    FROM (
        SELECT d.*, published_date, usual,
               [['originacion', 'contabilidad', 'riesgo'][f] FOR f IN [1, 2, 3]
                IF counts[f] = 0 OR abs(counts[f] - usual[f]) * 10 > usual[f]] AS failed
        FROM audits a JOIN deliveries d ON d.turn = a.turn + 1
    )
),
figures AS (
    SELECT run_date AS published_date, count(*) AS num_rows, count(*) FILTER (mismatch) AS num_mismatches,
           sum(abs_difference) AS total_abs_difference
    FROM (${daily_flagged_rows}) GROUP BY run_date
)
SELECT run_date, coalesce(array_to_string(failed, ','), '') AS failed_feeds, published_date, num_rows, num_mismatches,
       total_abs_difference
FROM audits LEFT JOIN figures USING (published_date)
WHERE turn > 0
