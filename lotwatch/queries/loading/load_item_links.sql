WITH crawled AS {{complete_cards}}, links AS (
    SELECT *, false AS inserted FROM item_links
    UNION ALL
    SELECT item_id, name, item_url, true
    FROM crawled ANTI JOIN item_links USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at, page_id, card_pos) = 1
)
SELECT *, (SELECT count(*) FROM crawled WHERE crawled.item_id = links.item_id) - inserted::BIGINT AS conflicts
FROM links
