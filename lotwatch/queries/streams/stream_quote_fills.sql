SELECT poll_id, item_url, fetched_at, min_price, deal_id,
    (epoch_us(deal_ts) - epoch_us(fetched_at)) / 1e6 AS wait_seconds
FROM {{polled_quotes}} JOIN {{priced_deals}} USING (item_url)
WHERE quantity > 0 AND deal_ts BETWEEN fetched_at AND fetched_at + INTERVAL 60 MINUTE
    AND abs(unit_price - min_price) < 0.01::DOUBLE
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY deal_ts, deal_id) = 1
