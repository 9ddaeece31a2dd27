WITH RECURSIVE namings AS (
    SELECT item_url, nullif(name, '') AS name FROM market_items
    UNION SELECT item_url, nullif(name, '') FROM item_links
    UNION SELECT item_url, nullif(name, '') FROM deals
), reachable (item_url, other_url) AS (
    SELECT DISTINCT item_url, item_url FROM namings
    UNION
    SELECT reachable.item_url, there.item_url
    FROM reachable JOIN namings AS here ON here.item_url = other_url JOIN namings AS there USING (name)
), members AS (
    SELECT item_url, min(other_url) AS group_url, count(*) AS group_items FROM reachable GROUP BY item_url
), name_counts AS (
    SELECT group_url, count(DISTINCT name) AS group_names FROM members JOIN namings USING (item_url) GROUP BY group_url
)
SELECT members.*, group_names FROM members JOIN name_counts USING (group_url)
