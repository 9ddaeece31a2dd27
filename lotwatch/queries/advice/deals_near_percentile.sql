SELECT deal_id, item_url, deal_ts, quantity, price, unit_price, percentile_price
FROM {{recent_unit_prices}} JOIN {{typical_lot_size}} USING (item_url)
WHERE abs(unit_price - percentile_price) < 0.01::DOUBLE
