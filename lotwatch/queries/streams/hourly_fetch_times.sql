-- Per item, the first fetch time in @input, then always the first one at least an hour later.
WITH RECURSIVE chain AS (
    SELECT item_url, min(fetched_at) AS fetched_at FROM @input GROUP BY item_url
    UNION ALL
    SELECT item_url, min(later.fetched_at)
    FROM chain JOIN @input AS later USING (item_url)
    WHERE later.fetched_at >= chain.fetched_at + INTERVAL 60 MINUTE
    GROUP BY item_url
)
SELECT * FROM chain
