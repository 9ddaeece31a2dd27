-- The history rows in @input with all that their label, price and style say.
WITH parts AS (
    SELECT *, {{label_time: label_text}} AS deal_ts,
        regexp_extract(label_text, '\d\d\.\d\d\.\d{4}, \d\d:\d\d:\d\d(?:[\pZ\t-\r\x85]*([x+]\d+))?', 1) AS suffix
    FROM @input
)
SELECT *,
    if(deal_ts IS NOT NULL AND suffix[1] = 'x', try_cast(suffix[2:] AS INTEGER), 1) AS quantity,
    if(deal_ts IS NOT NULL AND suffix[1] = '+', try_cast(suffix[2:] AS INTEGER), 1) AS enchant_level,
    CASE
        WHEN NOT regexp_matches(coalesce(label_text, ''), '\d\d\.\d\d\.\d{4}, \d\d:\d\d:\d\d') THEN 'no_match'
        WHEN deal_ts IS NULL THEN 'bad_date'
        WHEN quantity IS NULL OR enchant_level IS NULL THEN 'bad_number'
        ELSE 'ok'
    END AS label_status,
    {{lenient_price: price_text}} AS price,
    {{trimmed_text: replace(replace(coalesce(style, ''), 'color: ', ''), ';', '')}} AS row_color
FROM parts
