WITH shown AS {{shown_deals}}, visits AS (
    SELECT item_url, fetched_at,
        max(max(deal_ts)) OVER (
            PARTITION BY item_url ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS item_mark,
        max(max(deal_ts)) OVER (
            ORDER BY fetched_at, item_url ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS table_mark
    FROM shown
    GROUP BY item_url, fetched_at
)
SELECT item_url, count(DISTINCT (deal_ts, price)) AS seen_deals,
    count(DISTINCT (deal_ts, price)) FILTER (coalesce(deal_ts >= item_mark, true)) AS item_rule_deals,
    count(DISTINCT (deal_ts, price)) FILTER (coalesce(deal_ts >= table_mark, true)) AS table_rule_deals,
    count(*) FILTER (coalesce(deal_ts >= table_mark, true)) AS table_rule_rows
FROM shown JOIN visits USING (item_url, fetched_at)
GROUP BY item_url
