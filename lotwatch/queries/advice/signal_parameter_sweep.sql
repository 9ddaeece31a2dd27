WITH prices AS (
    SELECT item_url, list(unit_price ORDER BY unit_price) AS sorted FROM {{recent_unit_prices}} GROUP BY item_url
), items AS (
    SELECT item_url, min_price, sorted FROM market_items LEFT JOIN prices USING (item_url)
), settings AS (
    SELECT percentile, unnest([80, 90, 95]) AS factor_percent FROM (SELECT unnest([50, 55, 80, 90, 95]) AS percentile)
), trials AS (
    SELECT *, sorted[(len(sorted) * percentile + 99) // 100] * (factor_percent / 100) AS threshold
    FROM settings LEFT JOIN items ON true
)
SELECT percentile, factor_percent,
    count(item_url) FILTER (min_price < threshold) AS buy_items,
    count(item_url) FILTER (min_price >= threshold) AS wait_items,
    count(item_url) FILTER (threshold IS NOT NULL AND min_price IS NULL) AS no_quote_items,
    count(item_url) FILTER (threshold IS NULL) AS no_data_items
FROM trials
GROUP BY percentile, factor_percent
