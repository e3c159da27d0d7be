WITH files AS (
    SELECT feed, file_name, header_line, string_split(lower(header_line), ',') AS names,
           count(*) FILTER (raw_line <> '') AS num_lines
    FROM extract_lines
    GROUP BY feed, file_name, header_line
)
SELECT feed, file_name, header_line,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM (SELECT unnest(required) AS name EXCEPT SELECT unnest(names))) AS missing_columns,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM (SELECT unnest(names) AS name EXCEPT SELECT unnest(required))) AS extra_columns,
       names[1:5] = required AS in_order,
       num_lines
FROM files
JOIN (${required_columns}) USING (feed)
