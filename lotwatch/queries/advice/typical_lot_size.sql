WITH recent AS {{recent_unit_prices}}
SELECT * FROM {{percentile_and_lot_size: recent}}
