SELECT DISTINCT poll_id, item_url, fetched_at, {{lenient_price: quote_text}} AS min_price
FROM quote_polls
WHERE min_price IS NOT NULL
