WITH states AS (${daily_key_states}),
moves AS (
    SELECT coalesce(later.run_number, earlier.run_number + 1) AS run_number, earlier.is_open AS was_open, later.is_open
    FROM states earlier
    FULL JOIN states later
      ON earlier.run_number + 1 = later.run_number
     AND earlier.loanid IS NOT DISTINCT FROM later.loanid AND earlier.clienteid IS NOT DISTINCT FROM later.clienteid
)
SELECT run_date,
       count(*) FILTER (is_open) AS num_open,
       count(*) FILTER (is_open AND was_open IS NOT TRUE) AS num_new,
       count(*) FILTER (is_open AND was_open) AS num_persisting,
       count(*) FILTER (was_open AND is_open IS FALSE) AS num_resolved,
       count(*) FILTER (was_open AND is_open IS NULL) AS num_gone
FROM moves JOIN (SELECT DISTINCT run_number, run_date FROM states) USING (run_number)
GROUP BY run_date
