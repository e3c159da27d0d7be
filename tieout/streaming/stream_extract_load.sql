-- The control amount is the fourth required column of every feed.
SELECT feed, file_name, count(*) FILTER (status = 'ok') AS num_loaded,
       count(*) FILTER (status LIKE 'bad%') AS num_rejected, count(*) FILTER (status = 'empty') AS num_empty,
       coalesce(sum(accepted[4]::DECIMAL(18, 2)), 0) AS total_amount
FROM (${parsed_lines})
GROUP BY feed, file_name
