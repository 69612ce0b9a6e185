SELECT portfolio_id, outcome, change_bp, change_bp / 100 AS change_pct FROM held_cases
