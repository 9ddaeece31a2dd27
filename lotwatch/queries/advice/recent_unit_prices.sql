SELECT deal_id, item_url, deal_ts, quantity, price, price / quantity AS unit_price
FROM deals
WHERE deal_ts >= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND quantity <> 0
