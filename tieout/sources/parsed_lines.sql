-- Every line of the three feeds with its status and, if accepted, its required fields as text in table order.
WITH split AS (
    SELECT *, string_split(lower(header_line), ',') AS names,
           regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM extract_lines JOIN (${required_columns}) USING (feed)
),
bound AS (
    SELECT *,
           [fields[list_position(names, name)] FOR name IN required] AS quoted,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN quoted] AS unquoted,
           [if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
            FOR field IN unquoted] AS texts
    FROM split
),
checked AS (
    SELECT *, list_transform(texts, lambda field, position: field IS NULL OR CASE
        WHEN required[position] IN ('riesgoasignado', 'centrocosto') THEN true
        WHEN required[position] IN ('loanid', 'clienteid')
            THEN field SIMILAR TO '[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN required[position] IN ('fechadesembolso', 'fecha')
            THEN field SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND coalesce(year(try_cast(field AS DATE)) > 0, false)
        WHEN field NOT SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' THEN false
        WHEN required[position] IN ('pd', 'lgd') THEN coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        ELSE try_cast(field AS DECIMAL(18, 2)) IS NOT NULL END) AS fits
    FROM bound
)
SELECT line_id, feed, file_name,
       CASE WHEN coalesce(raw_line, '') = '' THEN 'empty'
            WHEN NOT list_has_all(names, required) THEN 'bad_header'
            WHEN array_to_string(fields, ',') IS DISTINCT FROM raw_line OR len(fields) > len(names) THEN 'bad_line'
            WHEN list_contains(fits, false) THEN 'bad_value'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN texts END AS accepted
FROM checked
