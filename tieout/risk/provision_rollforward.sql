WITH calendar AS (${risk_calendar}),
loans AS (
    SELECT run_date, next_date, loanid, coalesce(sum(provision), 0) AS amount
    FROM riesgo_daily JOIN calendar USING (run_date)
    GROUP BY run_date, next_date, loanid
),
moves AS (
    SELECT coalesce(later.run_date, earlier.next_date) AS run_date, earlier.amount AS opening, later.amount AS closing
    FROM loans earlier
    FULL JOIN loans later ON earlier.next_date = later.run_date AND earlier.loanid IS NOT DISTINCT FROM later.loanid
)
SELECT run_date, previous_date,
       coalesce(sum(opening), 0) AS opening_total,
       coalesce(sum(closing) FILTER (opening IS NULL), 0) AS arrivals,
       coalesce(sum(opening) FILTER (closing IS NULL), 0) AS exits,
       coalesce(sum(closing - opening) FILTER (closing > opening), 0) AS increases,
       coalesce(sum(opening - closing) FILTER (closing < opening), 0) AS decreases,
       coalesce(sum(closing), 0) AS closing_total
FROM moves JOIN calendar USING (run_date)
WHERE previous_date IS NOT NULL
GROUP BY run_date, previous_date
