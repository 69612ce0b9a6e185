SELECT * FROM quotes
WHERE symbol <> '' AND symbol = trim(symbol, ' ') AND NOT regexp_matches(symbol, '[,\r\n\x00]')
