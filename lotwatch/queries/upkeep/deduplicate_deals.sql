SELECT *, count(*) OVER sale - 1 AS removed_copies
FROM deals
WINDOW sale AS (PARTITION BY item_url, deal_ts, price)
QUALIFY deal_id = min(deal_id) OVER sale
