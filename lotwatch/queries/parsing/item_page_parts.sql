SELECT page_id, url AS item_url, fetched_at,
    regexp_extract(markup, '<[^>]* id="modelWaitRequest"[^>]*>') AS dialog,
    regexp_extract(markup, '(?s)<span[^>]* id="tempMinPrice".*?</span>|<div[^>]* id="tempMinPrice".*?</div>') AS quote,
    regexp_extract(markup, '(?s) id="contentHistoryLoots"[^>]*>(.*?)</tbody>', 1) AS history
FROM {{visible_markup}}
WHERE is_item_page
