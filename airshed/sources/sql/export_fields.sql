-- Every field of every non-empty line of the exports, unquoted; line 1 is a file's header.
WITH split AS (
    SELECT file_name,
           list_filter(string_split_regex(ltrim(csv_text, chr(65279)), '\r?\n'), lambda line: line <> '') AS lines
    FROM export_files
), lines AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM split
), fields AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM lines
)
SELECT file_name, line_no, width, place,
       nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS field
FROM fields
