WITH known AS (
    SELECT symbol, trade_date, volume,
           if(isfinite(high_price), high_price, NULL) AS high,
           if(isfinite(low_price), low_price, NULL) AS low,
           if(isfinite(open_price), open_price, NULL) AS opened,
           if(isfinite(close_price), close_price, NULL) AS closed,
           if(isfinite(adj_close), adj_close, NULL) AS adjusted,
           if(isfinite(pct_change), pct_change, NULL) AS pct
    FROM daily_quotes
), closes AS (
    SELECT symbol, trade_date, max(closed) AS previous FROM known WHERE closed > 0 GROUP BY ALL
)
SELECT known.symbol, count(*) AS n_rows,
       count(*) FILTER (high + low + opened + closed + volume + adjusted + pct IS NULL) AS n_missing,
       count(*) FILTER (high < low OR opened > high OR opened < low OR closed > high OR closed < low)
           AS n_bad_range,
       count(*) FILTER (closed <= 0 OR volume < 0) AS n_bad_sign,
       count(*) FILTER (known.trade_date NOT IN (SELECT * FROM trading_days)) AS n_off_calendar,
       count(*) FILTER (abs(pct - (closed / previous - 1) * 100) > 0.001) AS n_return_mismatch
FROM known
ASOF LEFT JOIN closes ON known.symbol = closes.symbol AND known.trade_date > closes.trade_date
GROUP BY known.symbol
