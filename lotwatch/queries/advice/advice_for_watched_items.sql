-- The buy rule for the items in @input, given their priced deals as "recent".
SELECT item_url, name, min_price, coalesce(deal_count, 0) AS deal_count, percentile_price, typical_quantity,
    percentile_price * 0.9::DOUBLE AS buy_below,
    CASE
        WHEN percentile_price IS NULL THEN 'NO_DATA'
        WHEN min_price IS NULL THEN 'NO_QUOTE'
        WHEN min_price < buy_below THEN 'BUY'
        ELSE 'WAIT'
    END AS signal
FROM @input LEFT JOIN {{percentile_and_lot_size: recent}} USING (item_url)
WHERE name IN (SELECT name FROM watchlist)
