SELECT page_id, item_url, fetched_at, min_price
FROM {{quoted_pages}} JOIN {{items_due_for_refresh}} USING (item_url)
WHERE last_updated IS NULL OR fetched_at > last_updated
