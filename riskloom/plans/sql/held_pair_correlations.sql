SELECT * FROM pair_statistics WHERE n_dates >= 20
