SELECT centrocosto, clienteid,
       (row_number() OVER (PARTITION BY centrocosto ORDER BY sum(abs_difference) DESC, clienteid))::INT AS center_rank,
       count(*) AS num_mismatches,
       sum(abs_difference) AS total_abs_difference,
       sum(abs_difference)::DOUBLE / (sum(sum(abs_difference)) OVER (PARTITION BY centrocosto))::DOUBLE AS center_share
FROM (${enriched_rows})
WHERE mismatch AND clienteid IS NOT NULL
GROUP BY centrocosto, clienteid
QUALIFY center_rank <= 10
