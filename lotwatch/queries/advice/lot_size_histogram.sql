SELECT item_url, quantity, count(*) AS deal_count,
    count(*) FILTER (abs(unit_price - p90_price) < 0.01::DOUBLE) AS near_count
FROM {{recent_unit_prices}} JOIN {{percentile_prices}} USING (item_url)
GROUP BY item_url, quantity
