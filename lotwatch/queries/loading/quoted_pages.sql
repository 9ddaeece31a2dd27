SELECT * FROM {{extract_quotes}}
WHERE min_price IS NOT NULL AND page_id IN (SELECT page_id FROM {{classify_snapshots}} WHERE page_status = 'ok')
