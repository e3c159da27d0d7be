WITH sightings AS (
    SELECT * FROM (SELECT * REPLACE (if(isnan(pd), NULL, pd) AS pd, if(isnan(lgd), NULL, lgd) AS lgd) FROM riesgo_daily)
    WHERE loanid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loanid, run_date
        ORDER BY pd DESC NULLS LAST, lgd DESC NULLS LAST, ead DESC NULLS LAST, provision DESC NULLS LAST) = 1
),
stretches AS (
    SELECT *, run_number - row_number() OVER (PARTITION BY loanid, pd, lgd, ead, provision ORDER BY run_date) AS stretch
    FROM sightings JOIN (${risk_calendar}) USING (run_date)
)
SELECT loanid, min(run_date) AS valid_from, last(next_date ORDER BY run_date) AS valid_to, pd, lgd, ead, provision
FROM stretches
GROUP BY loanid, pd, lgd, ead, provision, stretch
