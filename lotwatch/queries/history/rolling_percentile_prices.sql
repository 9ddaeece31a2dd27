WITH hours AS (SELECT item_url, date_trunc('hour', deal_ts) + INTERVAL 1 HOUR AS window_end FROM {{priced_deals}})
SELECT * FROM {{trailing_percentiles: hours}}
