WITH latest AS (
    SELECT * FROM {{decoded_rows: history_rows}} QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY item_url)
)
SELECT item_url, fetched_at AS measured_at, count(deal_ts) AS deal_rows,
    least((epoch_us(fetched_at) - epoch_us(arg_max(deal_ts, row_id))) / 3600e6, 24) AS liquidity
FROM market_items LEFT JOIN latest USING (item_url)
GROUP BY item_url, fetched_at
