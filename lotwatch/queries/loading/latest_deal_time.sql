SELECT item_url, max(deal_ts) AS item_mark FROM deals GROUP BY item_url
