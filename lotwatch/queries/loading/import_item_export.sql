WITH given AS (
    SELECT item_url, name,
        nullif(nullif(trim(min_price, ' '), ''), '0001-01-01 00:00:00') AS price_text,
        nullif(nullif(trim(liquidity, ' '), ''), '0001-01-01 00:00:00') AS liquidity_text,
        nullif(nullif(trim(last_updated, ' '), ''), '0001-01-01 00:00:00') AS time_text
    FROM item_export
)
SELECT item_url, name, {{exported_number: price_text}} AS min_price, {{exported_number: liquidity_text}} AS liquidity,
    if(
        regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,7})?') AND time_text >= '0001',
        try_cast(time_text[:26] AS TIMESTAMP) AT TIME ZONE 'UTC', NULL
    ) AS last_updated,
    liquidity_text IS NULL AS unmeasured,
    CASE
        WHEN coalesce(trim(item_url, ' '), '') = '' THEN 'no_url'
        WHEN coalesce(trim(name, ' '), '') = '' THEN 'no_name'
        WHEN price_text IS NOT NULL AND min_price IS NULL THEN 'bad_price'
        WHEN liquidity_text IS NOT NULL AND liquidity IS NULL THEN 'bad_liquidity'
        WHEN time_text IS NOT NULL AND last_updated IS NULL THEN 'bad_time'
        ELSE 'ok'
    END AS status
FROM given
