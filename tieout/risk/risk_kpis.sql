SELECT riesgoasignado, mismatch, count(*) AS num_rows,
       coalesce(sum(ead), 0) AS total_ead,
       coalesce(sum(provision), 0) AS total_provision,
       sum(coalesce(pd, 0) * coalesce(lgd, 0) * coalesce(ead, 0)::DOUBLE) AS expected_loss,
       sum(risk_mismatch_score) AS total_score,
       sum(coalesce(pd, 0) * coalesce(ead, 0)::DOUBLE) / nullif(total_ead, 0)::DOUBLE AS weighted_pd
FROM (${enriched_rows})
GROUP BY riesgoasignado, mismatch
