WITH observations AS (
    SELECT 'stored' AS source, obs_id AS source_id, name, price, observed_at FROM price_log
    UNION
    SELECT 'poll', poll_id, name, {{strict_price: quote_text}}::VARCHAR::DOUBLE, fetched_at
    FROM quote_polls JOIN market_items USING (item_url)
)
SELECT * FROM observations
WHERE price IS NOT NULL
    AND coalesce(observed_at >= (SELECT max(fetched_at) FROM quote_polls) - INTERVAL 168 HOUR, true)
