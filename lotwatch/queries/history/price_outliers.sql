WITH paid AS {{paid_deals}}, usual AS (
    SELECT item_url, deal_date, enchant_level, row_color, count(*) AS peer_count,
        list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM paid
    GROUP BY item_url, deal_date, enchant_level, row_color
)
SELECT deal_id, item_url, deal_ts, unit_price, median_price, peer_count,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM paid JOIN usual USING (item_url, deal_date, enchant_level, row_color)
WHERE peer_count >= 5 AND (unit_price > 5 * median_price OR unit_price * 5 < median_price)
