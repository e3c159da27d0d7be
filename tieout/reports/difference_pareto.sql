WITH running AS (
    SELECT abs_difference,
           count(*) OVER largest_first AS rows_so_far,
           sum(abs_difference) OVER largest_first AS amount_so_far,
           count(*) OVER () AS all_rows,
           sum(abs_difference) OVER () AS whole_amount
    FROM (${enriched_rows})
    WINDOW largest_first AS (ORDER BY abs_difference DESC ROWS UNBOUNDED PRECEDING)
)
SELECT target_percent, min(rows_so_far) AS num_rows, min(amount_so_far) AS covered_difference,
       max(abs_difference) AS smallest_difference, min(rows_so_far / all_rows) AS row_share
FROM (SELECT *, unnest([50, 80, 90, 95, 99]) AS target_percent FROM running)
WHERE whole_amount > 0 AND amount_so_far * 100 >= whole_amount * target_percent
GROUP BY target_percent
