SELECT DISTINCT * FROM close_prices WHERE close_price > 0
