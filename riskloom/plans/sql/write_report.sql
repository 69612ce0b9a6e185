SELECT line_text FROM report
