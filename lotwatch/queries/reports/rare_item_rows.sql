-- The rare-item report on the deals in @input, unordered.
SELECT 'MultiColor' AS item_type, item_url, name, count(DISTINCT row_color) AS value
FROM @input
GROUP BY item_url, name
HAVING value >= 2
UNION ALL
SELECT 'HighEnchant', item_url, name, max(enchant_level) AS value
FROM @input
GROUP BY item_url, name
HAVING value >= 2
