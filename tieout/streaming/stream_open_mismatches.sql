SELECT centrocosto, count(*) AS num_keys, count(*) FILTER (gap > 1000) AS num_mismatches,
       sum(gap) AS total_abs_difference
FROM (SELECT * FROM (${change_gaps})
      QUALIFY row_number() OVER (PARTITION BY loanid, clienteid ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE op <> 'delete'
GROUP BY centrocosto
