SELECT file_name, line_no, line_text FROM quote_lines WHERE NOT starts_with(line_text, 'Date')
