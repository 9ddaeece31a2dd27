SELECT min(deal_id) AS keep_id, item_url, deal_ts, price, count(*) AS copies,
    count(DISTINCT (quantity, enchant_level, row_color)) AS variants
FROM deals
GROUP BY item_url, deal_ts, price
HAVING count(*) > 1
