SELECT item_url, date_trunc('hour', deal_ts) AS hour_start, count(*) AS deal_count, sum(quantity)::BIGINT AS pieces,
    sum(price) AS turnover, min(unit_price) AS low_price, max(unit_price) AS high_price
FROM {{genuine_sales}}
GROUP BY item_url, hour_start
