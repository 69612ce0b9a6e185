SELECT symbol, n_dates, alpha, beta, sqrt(residual_variance) AS residual_stddev FROM market_fits
