WITH plain AS (
    SELECT page_id, count(*) AS deal_count, count({{strict_price: price_text}}) AS priced,
        arg_max({{label_time: label_text}}, row_pos) AS reach
    FROM {{extract_deal_rows}}
    WHERE {{is_plain_label: label_text}}
    GROUP BY page_id
), newest AS (
    SELECT item_url, fetched_at, {{strict_price: quote_text}}::VARCHAR::DOUBLE AS quoted,
        least((epoch_us(fetched_at) - epoch_us(reach)) / 3600e6, 24) AS hours,
        sum(deal_count) OVER (PARTITION BY item_url) AS appended
    FROM {{extract_quotes}} LEFT JOIN plain USING (page_id)
    WHERE page_id IN (SELECT page_id FROM {{classify_snapshots}} WHERE page_status = 'ok')
        AND quoted IS NOT NULL AND deal_count IS NOT DISTINCT FROM priced
    QUALIFY row_number() OVER (PARTITION BY item_url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT item_url, name, coalesce(quoted, min_price) AS min_price, coalesce(hours, liquidity) AS liquidity,
    coalesce(fetched_at, last_updated) AS last_updated, coalesce(appended, 0)::BIGINT AS appended_deals
FROM market_items LEFT JOIN newest USING (item_url)
