WITH ordered AS (
    SELECT *, lead(changed_at) OVER history AS next_changed_at,
           row_number() OVER history
               - row_number() OVER (PARTITION BY loanid, clienteid, gap > 1000 ORDER BY changed_at, change_id) AS run
    FROM (${change_gaps})
    WINDOW history AS (PARTITION BY loanid, clienteid ORDER BY changed_at, change_id)
)
SELECT first(change_id ORDER BY changed_at, change_id) AS first_change_id, loanid, clienteid,
       min(changed_at) AS opened_at, last(next_changed_at ORDER BY changed_at, change_id) AS closed_at,
       count(*) AS num_changes, max(gap) AS max_abs_difference
FROM ordered
WHERE gap > 1000
GROUP BY loanid, clienteid, run
