SELECT * FROM market_items WHERE name IN (SELECT name FROM watchlist)
