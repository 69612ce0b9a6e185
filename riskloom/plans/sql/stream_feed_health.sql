SELECT symbol, to_timestamp(floor(epoch(quoted_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_rows, count(DISTINCT update_id) AS n_updates,
       count(DISTINCT update_id) FILTER (delay_us > 60000000) AS n_late,
       count(DISTINCT update_id) FILTER ((isfinite(close_price) AND close_price > 0) IS NOT TRUE)
           AS n_invalid,
       max(delay_us) AS max_delay_us
FROM (SELECT *, epoch_us(received_at) - epoch_us(quoted_at) AS delay_us FROM price_updates)
GROUP BY ALL
