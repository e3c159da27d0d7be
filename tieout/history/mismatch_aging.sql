WITH states AS (${daily_key_states}),
open_runs AS (
    SELECT *, run_number - row_number() OVER (PARTITION BY loanid, clienteid ORDER BY run_number) AS streak
    FROM states
    WHERE is_open
)
SELECT loanid, clienteid, min(run_date) AS open_since, count(*) AS num_runs,
       (max(run_date) - min(run_date))::INT AS age_days,
       count(*) OVER (PARTITION BY loanid, clienteid) > 1 AS reopened,
       arg_max(max_abs_difference, run_date) AS max_abs_difference
FROM open_runs
GROUP BY loanid, clienteid, streak
QUALIFY max(run_date) = (SELECT max(run_date) FROM states)
