WITH page_rows AS (
    SELECT * FROM {{extract_deal_rows}}
    WHERE page_id IN (SELECT page_id FROM {{classify_snapshots}} WHERE page_status = 'ok')
)
SELECT * FROM {{decoded_rows: page_rows}} WHERE label_status = 'ok' AND price IS NOT NULL
