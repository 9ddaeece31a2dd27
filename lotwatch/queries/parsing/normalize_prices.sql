SELECT row_id, {{lenient_price: price_text}} AS price, price IS NOT NULL AS price_ok,
    coalesce(price, 0) AS fallback_price
FROM history_rows
