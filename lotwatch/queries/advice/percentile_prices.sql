SELECT item_url, count(*) AS deal_count,
    list(unit_price ORDER BY unit_price)[(8 * count(*) + 9) // 10] AS p80_price,
    list(unit_price ORDER BY unit_price)[(9 * count(*) + 9) // 10] AS p90_price,
    min(deal_ts) AS oldest_deal, max(deal_ts) AS newest_deal
FROM {{recent_unit_prices}}
GROUP BY item_url
