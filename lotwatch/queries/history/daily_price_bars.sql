SELECT item_url, deal_date,
    first(unit_price ORDER BY deal_ts, deal_id) AS open_price, max(unit_price) AS high_price,
    min(unit_price) AS low_price, last(unit_price ORDER BY deal_ts, deal_id) AS close_price,
    count(*) AS deal_count, sum(quantity)::BIGINT AS pieces, sum(price) AS turnover, turnover / pieces AS mean_price
FROM {{genuine_sales}}
GROUP BY item_url, deal_date
