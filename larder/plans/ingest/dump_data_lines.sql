-- The fields of each line below a header, with the header's names.
SELECT file_id, line_no, names, string_split(replace(line_text, '"', '_'), chr(9)) AS fields
FROM dump_lines JOIN ${dump_headers} USING (file_id)
WHERE line_no > header_line_no
