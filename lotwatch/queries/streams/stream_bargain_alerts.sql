WITH thresholds AS (
    SELECT item_url, deal_date + 1 AS quote_date,
        0.9::DOUBLE * list(unit_price ORDER BY unit_price)[(9 * count(*) + 9) // 10] AS buy_below
    FROM {{priced_deals}}
    GROUP BY item_url, deal_date
), quotes AS (
    SELECT *, fetched_at::DATE AS quote_date FROM {{polled_quotes}} WHERE min_price > 0
)
SELECT poll_id, item_url, fetched_at, min_price, buy_below
FROM quotes LEFT JOIN thresholds USING (item_url, quote_date)
QUALIFY min_price < buy_below
    AND lag(min_price < buy_below) OVER (PARTITION BY item_url ORDER BY fetched_at, poll_id) IS NOT TRUE
