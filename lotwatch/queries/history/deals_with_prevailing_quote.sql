SELECT deal_id, deals.item_url, deal_ts, price / nullif(quantity, 0) AS unit_price,
    poll_id, fetched_at AS quoted_at, min_price AS quote_price, unit_price / nullif(min_price, 0) AS paid_ratio
FROM deals LEFT JOIN {{polled_quotes}} AS quotes
    ON quotes.item_url = deals.item_url AND fetched_at <= deal_ts AND fetched_at > deal_ts - INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY fetched_at DESC, poll_id DESC) = 1
