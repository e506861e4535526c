-- Every line of the matching extracts, with its `fields` and those of its file's `header`.
WITH split AS (
    SELECT *,
        [
            if(field SIMILAR TO '"([^"]|"")*"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1)
        ] AS fields
    FROM extract_lines
    WHERE file_name GLOB 'REPORTING_EXTRACT_*.txt'
)
SELECT *, line_no = header_line AS is_header, trim(line_text, ${white_space}) = '' AS is_blank
FROM split
JOIN (SELECT file_name, min(line_no) AS header_line, arg_min(fields, line_no) AS header FROM split GROUP BY ALL)
    USING (file_name)
