WITH sent AS (
    SELECT run_date, 'originacion' AS feed, loanid FROM originacion_daily
    UNION ALL SELECT run_date, 'contabilidad', loanid FROM contabilidad_daily
    UNION ALL SELECT run_date, 'riesgo', loanid FROM riesgo_daily
),
calendar AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date FROM sent GROUP BY run_date),
due AS (SELECT *, unnest(['originacion', 'contabilidad', 'riesgo']) AS feed FROM calendar),
counted AS (
    SELECT run_date, feed, previous_date,
           (SELECT count(*) FROM sent s WHERE s.feed = d.feed AND s.run_date = d.run_date) AS num_rows,
           (SELECT count(DISTINCT loanid) FROM sent s WHERE s.feed = d.feed AND s.run_date = d.run_date) AS num_loans,
           (SELECT count(loanid)
            FROM (SELECT loanid FROM sent s WHERE s.feed = d.feed AND s.run_date = d.previous_date
                  EXCEPT SELECT loanid FROM sent s WHERE s.feed = d.feed AND s.run_date = d.run_date)) AS num_lost
    FROM due d
)
SELECT run_date, feed, num_rows, num_loans AS num_distinct_loans,
       lag(num_rows) OVER (PARTITION BY feed ORDER BY run_date) AS previous_rows,
       CASE WHEN previous_date IS NOT NULL THEN num_lost END AS num_lost_loans,
       num_rows = 0 OR coalesce(abs(num_rows - previous_rows) * 10 > previous_rows, false) AS alert
FROM counted
