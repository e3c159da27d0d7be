SELECT centrocosto,
       CASE WHEN _merge = 'left_only' THEN 'not_in_ledger'
            WHEN _merge = 'right_only' THEN 'not_in_origination'
            WHEN lacks_amount THEN 'missing_amount'
            WHEN difference > 1000 THEN 'ledger_lower'
            WHEN difference < -1000 THEN 'ledger_higher'
            WHEN difference = 0 THEN 'equal'
            ELSE 'within_tolerance' END AS cause,
       count(*) AS num_rows, sum(difference) AS net_difference, sum(abs_difference) AS total_abs_difference
FROM (${reconciled_rows})
GROUP BY centrocosto, cause
