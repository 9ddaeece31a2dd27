WITH scale AS (
    SELECT row_color AS color, min(sort_order) AS sort_order FROM color_tiers GROUP BY row_color
), colored AS (
    SELECT *, coalesce(nullif({{repaired_color: row_color}}, '#EEEEEE'), 'rgb(238, 238, 238)') AS color
    FROM {{paid_deals}}
), variants AS (
    SELECT item_url, coalesce(sort_order, 0) AS tier, greatest(enchant_level, 1) AS level, count(*) AS deal_count,
        list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price,
        list(unit_price ORDER BY unit_price)[(9 * count(*) + 9) // 10] AS p90_price
    FROM colored LEFT JOIN scale USING (color)
    GROUP BY item_url, tier, level
), bases AS (
    SELECT item_url, first(median_price ORDER BY tier, level) AS base_price
    FROM variants
    WHERE tier > 0
    GROUP BY item_url
)
SELECT variants.*, median_price / base_price AS premium FROM variants LEFT JOIN bases USING (item_url)
