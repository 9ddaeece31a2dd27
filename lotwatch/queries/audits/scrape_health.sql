WITH page_rows AS {{extract_deal_rows}}, row_counts AS (
    SELECT page_id, count(*) AS total, count(*) FILTER (label_status <> 'ok') AS labels,
        count(*) - count(price) AS prices
    FROM {{decoded_rows: page_rows}}
    GROUP BY page_id
)
SELECT date_trunc('hour', fetched_at) AS hour_start,
    count(*) FILTER (page_status = 'ok') AS ok_pages,
    count(*) FILTER (page_status = 'rate_limited') AS rate_limited_pages,
    count(*) FILTER (page_status = 'no_quote') AS no_quote_pages,
    count(*) FILTER (page_status = 'no_history') AS no_history_pages,
    count(DISTINCT url) FILTER (page_status = 'ok') AS items_refreshed,
    coalesce(sum(total) FILTER (page_status = 'ok'), 0)::BIGINT AS deal_rows,
    coalesce(sum(labels) FILTER (page_status = 'ok'), 0)::BIGINT AS bad_labels,
    coalesce(sum(prices) FILTER (page_status = 'ok'), 0)::BIGINT AS bad_prices
FROM {{classify_snapshots}} LEFT JOIN row_counts USING (page_id)
WHERE page_status <> 'catalog'
GROUP BY hour_start
