WITH quotes AS (
    SELECT *, date_trunc('hour', fetched_at) AS window_end FROM {{polled_quotes}}
), rated AS (
    SELECT poll_id, item_url, fetched_at, min_price, coalesce(deal_count, 0) AS deal_count, percentile_price,
        CASE
            WHEN percentile_price IS NULL THEN 'NO_DATA'
            WHEN min_price < percentile_price * 0.9::DOUBLE THEN 'BUY'
            ELSE 'WAIT'
        END AS signal
    FROM quotes LEFT JOIN {{trailing_percentiles: quotes}} USING (item_url, window_end)
), resales AS (
    SELECT poll_id, min(deal_ts) AS resold_at
    FROM rated JOIN {{priced_deals}} USING (item_url)
    WHERE signal = 'BUY' AND unit_price >= percentile_price
        AND deal_ts > fetched_at AND deal_ts <= fetched_at + INTERVAL 24 HOUR
    GROUP BY poll_id
)
SELECT * FROM rated LEFT JOIN resales USING (poll_id)
