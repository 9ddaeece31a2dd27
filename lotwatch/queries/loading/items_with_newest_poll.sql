WITH newest AS (
    SELECT * FROM {{polled_quotes}}
    QUALIFY row_number() OVER (PARTITION BY item_url ORDER BY fetched_at DESC, poll_id DESC) = 1
)
SELECT items.item_url, name, coalesce(newest.min_price, items.min_price) AS min_price, liquidity,
    coalesce(fetched_at, last_updated) AS last_updated, poll_id
FROM market_items AS items
LEFT JOIN newest ON newest.item_url = items.item_url AND fetched_at > coalesce(last_updated, '-infinity')
