WITH newest AS (
    SELECT * FROM {{refreshing_pages}}
    QUALIFY row_number() OVER (PARTITION BY item_url ORDER BY fetched_at DESC, page_id DESC) = 1
), added AS (
    SELECT item_url, count(*) AS deal_count FROM {{refreshed_deals}} GROUP BY item_url
)
SELECT item_url, name, coalesce(newest.min_price, market_items.min_price) AS min_price, liquidity,
    coalesce(fetched_at, last_updated) AS last_updated,
    fetched_at IS NOT NULL AS refreshed, coalesce(deal_count, 0) AS new_deals
FROM market_items LEFT JOIN newest USING (item_url) LEFT JOIN added USING (item_url)
