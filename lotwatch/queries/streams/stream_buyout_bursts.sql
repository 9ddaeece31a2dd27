WITH paused AS (
    SELECT *, epoch_us(deal_ts) - lag(epoch_us(deal_ts)) OVER (PARTITION BY item_url ORDER BY deal_ts) > 60e6 AS paused
    FROM {{genuine_sales}}
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY item_url ORDER BY deal_ts) AS burst FROM paused
)
SELECT item_url, min(deal_ts) AS burst_start, max(deal_ts) AS burst_end, count(*) AS deal_count,
    sum(quantity)::BIGINT AS pieces, sum(price) AS turnover
FROM numbered
GROUP BY item_url, burst
HAVING count(*) >= 5
