WITH best AS (
    SELECT * FROM {{import_item_export}}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY item_url
        ORDER BY last_updated DESC NULLS LAST, min_price DESC NULLS LAST, liquidity DESC NULLS LAST, name DESC
    ) = 1
), changed AS (
    SELECT item_url, coalesce(items.name, best.name) AS name, best.min_price, best.liquidity, best.last_updated,
        if(items.name IS NULL, 'inserted', 'updated') AS action
    FROM best LEFT JOIN market_items AS items USING (item_url)
    WHERE items.name IS NULL OR best.last_updated > coalesce(items.last_updated, '-infinity')
)
SELECT * FROM changed
UNION ALL
SELECT *, 'kept' FROM market_items ANTI JOIN changed USING (item_url)
