-- Each dump file's header line, with the column names that it gives.
SELECT
    file_id,
    min(line_no) AS header_line_no,
    string_split(arg_min(line_text, line_no), chr(9)) AS raw_names,
    string_split(translate(arg_min(line_text, line_no),
        '"-ABCDEFGHIJKLMNOPQRSTUVWXYZ', '__abcdefghijklmnopqrstuvwxyz'), chr(9)) AS names
FROM dump_lines
GROUP BY file_id
