SELECT page_id, item_url, fetched_at, {{element_text: quote}} AS quote_text, {{lenient_price: quote_text}} AS min_price
FROM {{item_page_parts}}
WHERE quote_text <> ''
