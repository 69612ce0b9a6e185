WITH levels AS (
    SELECT portfolio_id, trade_date,
           sum(change_bp) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS level
    FROM held_days
), troughs AS (
    SELECT portfolio_id, trade_date AS trough, peak, (peak - level)::BIGINT AS drawdown_bp
    FROM (
        SELECT *, greatest(0, max(level) OVER (PARTITION BY portfolio_id ORDER BY trade_date)) AS peak
        FROM levels
    )
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY level - peak, trade_date) = 1
)
SELECT portfolio_id, drawdown_bp,
       max(trade_date) FILTER (drawdown_bp > 0 AND trade_date < trough AND level = peak) AS peak_date,
       max(trough) FILTER (drawdown_bp > 0) AS trough_date,
       min(trade_date) FILTER (drawdown_bp > 0 AND trade_date > trough AND level >= peak)
           AS recovery_date
FROM troughs JOIN levels USING (portfolio_id)
GROUP BY portfolio_id, drawdown_bp
