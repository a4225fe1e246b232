SELECT DISTINCT * REPLACE (upper(trim(symbol, ' ')) AS symbol) FROM portfolio_trades WHERE symbol IS NOT NULL
