WITH sales AS (
    SELECT item_url, deal_ts, shown IS NOT NULL AS is_shown, stored IS NOT NULL AS is_stored,
        min(deal_ts) FILTER (shown) OVER item AS first_shown,
        max(deal_ts) FILTER (shown) OVER item AS last_shown,
        max(deal_ts) FILTER (stored) OVER item AS mark
    FROM (SELECT DISTINCT item_url, deal_ts, price, true AS shown FROM {{shown_deals}})
    FULL JOIN (SELECT DISTINCT item_url, deal_ts, price, true AS stored FROM deals) USING (item_url, deal_ts, price)
    WINDOW item AS (PARTITION BY item_url)
)
SELECT item_url,
    count(*) FILTER (is_shown AND is_stored) AS matched,
    count(*) FILTER (NOT is_stored AND deal_ts < mark) AS lost,
    count(*) FILTER (NOT is_stored AND coalesce(deal_ts >= mark, true)) AS pending,
    count(*) FILTER (NOT is_shown AND deal_ts BETWEEN first_shown AND last_shown) AS unconfirmed
FROM sales
WHERE first_shown IS NOT NULL
GROUP BY item_url
