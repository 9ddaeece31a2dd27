WITH unmatched AS (
    SELECT name, count(*) AS listed FROM watchlist ANTI JOIN market_items USING (name) GROUP BY name
)
SELECT unmatched.name, listed, count(item_url) AS near_items, min(items.name) AS suggestion
FROM unmatched LEFT JOIN market_items AS items ON {{loose_name: items.name}} = {{loose_name: unmatched.name}}
GROUP BY unmatched.name, listed
