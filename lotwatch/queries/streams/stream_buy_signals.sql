WITH due AS MATERIALIZED (
    SELECT page_id, item_url, fetched_at, quoted.min_price
    FROM {{quoted_pages}} AS quoted JOIN {{select_watchlist}} USING (item_url)
    WHERE last_updated IS NULL OR fetched_at >= last_updated + INTERVAL 60 MINUTE
), accepted AS (
    SELECT * FROM due SEMI JOIN {{hourly_fetch_times: due}} USING (item_url, fetched_at)
    QUALIFY page_id = min(page_id) OVER (PARTITION BY item_url, fetched_at)
), items AS (
    SELECT item_url, name, coalesce(accepted.min_price, market_items.min_price) AS min_price,
        coalesce(fetched_at, last_updated) AS last_updated
    FROM market_items LEFT JOIN accepted USING (item_url)
    QUALIFY row_number() OVER (PARTITION BY item_url ORDER BY fetched_at DESC) = 1
), shown AS (
    SELECT * FROM {{readable_page_deals}} WHERE page_id IN (SELECT page_id FROM accepted)
), recent AS (
    SELECT item_url, quantity, price / quantity AS unit_price
    FROM (SELECT * FROM deals UNION ALL BY NAME SELECT * FROM {{deals_page_by_page: shown}})
    WHERE deal_ts >= (SELECT max(fetched_at) FROM snapshots) - INTERVAL 24 HOUR AND quantity <> 0
)
SELECT advice.*, last_updated FROM {{advice_for_watched_items: items}} AS advice JOIN items USING (item_url)
