SELECT * EXCLUDE (lacks_amount, risk_mismatch_score)
FROM (${enriched_rows})
