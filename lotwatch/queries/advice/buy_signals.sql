WITH recent AS {{recent_unit_prices}}
SELECT * FROM {{advice_for_watched_items: market_items}}
