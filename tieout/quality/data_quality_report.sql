SELECT loanid, ${quality_flags}, ${has_quality_issue} AS any_quality_issue
FROM (${enriched_rows})
