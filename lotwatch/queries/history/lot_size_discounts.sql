WITH day_prices AS (
    SELECT item_url, deal_date, quantity, count(*) AS deal_count,
        list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS day_price
    FROM {{paid_deals}}
    GROUP BY item_url, deal_date, quantity
)
SELECT item_url, lots.quantity, count(*) AS days, sum(lots.deal_count)::BIGINT AS deal_count,
    avg(lots.day_price / singles.day_price) AS price_ratio
FROM day_prices AS lots JOIN day_prices AS singles USING (item_url, deal_date)
WHERE lots.quantity > 1 AND singles.quantity = 1
GROUP BY item_url, lots.quantity
