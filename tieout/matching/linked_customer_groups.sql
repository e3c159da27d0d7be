WITH RECURSIVE holdings AS (
    SELECT * FROM (SELECT loanid, clienteid FROM originacion UNION SELECT loanid, clienteid FROM contabilidad)
    WHERE loanid IS NOT NULL AND clienteid IS NOT NULL
),
links AS (
    SELECT DISTINCT a.clienteid, b.clienteid AS other
    FROM holdings a JOIN holdings b ON a.loanid = b.loanid AND a.clienteid <> b.clienteid
),
reach AS (
    SELECT clienteid, other FROM links
    UNION
    SELECT reach.clienteid, links.other FROM reach JOIN links ON reach.other = links.clienteid
),
members AS (SELECT clienteid, min(other) AS group_id FROM reach GROUP BY clienteid),
sizes AS (
    SELECT group_id, count(DISTINCT clienteid) AS num_customers, count(DISTINCT loanid) AS num_distinct_loans
    FROM members JOIN holdings USING (clienteid)
    GROUP BY group_id
)
SELECT clienteid, group_id, num_customers, num_distinct_loans FROM members JOIN sizes USING (group_id)
