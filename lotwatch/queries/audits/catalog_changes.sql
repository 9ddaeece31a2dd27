WITH crawled AS (
    SELECT item_url, last(name ORDER BY fetched_at, page_id, card_pos) AS catalog_name
    FROM {{complete_cards}}
    GROUP BY item_url
)
SELECT item_url,
    CASE WHEN name IS NULL THEN 'new' WHEN catalog_name IS NULL THEN 'missing' ELSE 'renamed' END AS change,
    name AS stored_name, catalog_name
FROM market_items FULL JOIN crawled USING (item_url)
WHERE name IS DISTINCT FROM catalog_name
