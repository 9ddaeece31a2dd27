SELECT row_id, item_url, fetched_at, deal_ts, price
FROM {{decoded_rows: history_rows}}
WHERE deal_ts IS NOT NULL AND price IS NOT NULL
