WITH candidates AS (
    SELECT item_url, name, min_price, liquidity, percentile_price, typical_quantity,
        (percentile_price - min_price) * typical_quantity AS lot_gain
    FROM market_items JOIN {{typical_lot_size}} USING (item_url)
    WHERE min_price > 0 AND min_price < percentile_price * 0.9::DOUBLE
)
SELECT (row_number() OVER (ORDER BY lot_gain DESC, item_url))::INTEGER AS position, *
FROM candidates
ORDER BY position
LIMIT 100
