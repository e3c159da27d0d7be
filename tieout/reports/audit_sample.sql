WITH running AS (
    SELECT loanid, clienteid,
           sum(abs_difference) AS total_abs_difference,
           sum(sum(abs_difference)) OVER (ORDER BY loanid NULLS LAST, clienteid NULLS LAST) AS amount_so_far,
           sum(sum(abs_difference)) OVER () AS whole_amount
    FROM (${reconciled_rows})
    WHERE mismatch
    GROUP BY loanid, clienteid
),
-- Positions are scaled by 400 so that no point is rounded.
points AS (SELECT (2 * i - 1) * (SELECT max(whole_amount) FROM running) AS point FROM range(1, 201) AS numbers(i))
SELECT loanid, clienteid, total_abs_difference, count(*) AS num_hits
FROM running
JOIN points ON point > (amount_so_far - total_abs_difference) * 400 AND point <= amount_so_far * 400
GROUP BY loanid, clienteid, total_abs_difference
