-- Each item's percentile price and typical lot size, from the priced deals in @input.
WITH prices AS (
    SELECT item_url, count(*) AS deal_count,
        list(unit_price ORDER BY unit_price)[(9 * count(*) + 9) // 10] AS percentile_price
    FROM @input
    GROUP BY item_url
)
SELECT item_url, deal_count, percentile_price, quantity AS typical_quantity
FROM @input JOIN prices USING (item_url)
WHERE abs(unit_price - percentile_price) < 0.01::DOUBLE
GROUP BY item_url, deal_count, percentile_price, quantity
QUALIFY row_number() OVER (PARTITION BY item_url ORDER BY count(*) DESC, min(unit_price), quantity) = 1
