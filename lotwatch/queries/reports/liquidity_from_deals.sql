WITH sales AS (
    SELECT DISTINCT item_url, deal_ts, price FROM deals WHERE deal_ts <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
)
SELECT item_url, count(deal_ts) AS sale_count, list(deal_ts ORDER BY deal_ts DESC)[least(count(*), 200)] AS reach_ts,
    least((epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - epoch_us(reach_ts)) / 3600e6, 24) AS liquidity
FROM market_items LEFT JOIN sales USING (item_url)
GROUP BY item_url
