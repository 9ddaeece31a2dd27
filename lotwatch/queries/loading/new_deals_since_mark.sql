WITH marked AS (
    SELECT row_id, item_url, deal_ts, item_mark, (SELECT max(deal_ts) FROM deals) AS global_mark
    FROM {{decoded_rows: history_rows}} LEFT JOIN {{latest_deal_time}} USING (item_url)
    WHERE deal_ts IS NOT NULL
)
SELECT *, coalesce(deal_ts >= item_mark, true) AS new_for_item, coalesce(deal_ts >= global_mark, true) AS new_for_table
FROM marked
