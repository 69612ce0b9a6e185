SELECT portfolio_id, line_no, outcome, dollars, line_text FROM report
