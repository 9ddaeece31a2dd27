-- Without obs_id, which only has to be new.
SELECT page_id, name, {{strict_price: quote_text}}::VARCHAR::DOUBLE AS price, fetched_at AS observed_at
FROM {{extract_quotes}} JOIN market_items USING (item_url)
WHERE price IS NOT NULL
