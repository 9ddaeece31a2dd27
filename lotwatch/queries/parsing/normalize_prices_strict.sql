SELECT row_id, {{strict_price: price_text}} AS price, price IS NOT NULL AS valid FROM history_rows
