-- The percentile price of the 24 hours before each item_url and window_end in @input.
SELECT item_url, window_end, count(*) AS deal_count,
    list_sort(list(unit_price))[(9 * count(*) + 9) // 10] AS percentile_price
FROM (SELECT DISTINCT item_url, window_end FROM @input) JOIN {{priced_deals}} USING (item_url)
WHERE epoch_us(window_end) - epoch_us(deal_ts) BETWEEN 1 AND 24 * 3600e6
GROUP BY item_url, window_end
