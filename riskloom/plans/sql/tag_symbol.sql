SELECT file_name, line_no, line_text, regexp_replace(file_name, '\.csv$', '') AS symbol
FROM price_lines
