SELECT page_id, url, snapshots.fetched_at,
    CASE
        WHEN item_url IS NULL THEN 'catalog'
        WHEN dialog <> '' AND NOT regexp_matches(dialog, '(?i) hidden[ =>]|display:\s*none|visibility:\s*hidden')
            THEN 'rate_limited'
        WHEN {{element_text: quote}} = '' THEN 'no_quote'
        WHEN NOT regexp_matches(history, '<tr[ >]') THEN 'no_history'
        ELSE 'ok'
    END AS page_status
FROM snapshots LEFT JOIN {{item_page_parts}} USING (page_id)
