SELECT * FROM {{genuine_deals}} WHERE deal_id IN (SELECT min(deal_id) FROM deals GROUP BY item_url, deal_ts, price)
