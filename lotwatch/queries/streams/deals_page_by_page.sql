-- The deals appended when the decoded rows in @input are loaded one page after another.
WITH page_marks AS (
    SELECT page_id, max(max(deal_ts)) OVER (
        PARTITION BY item_url ORDER BY fetched_at, page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS page_mark
    FROM @input
    GROUP BY item_url, fetched_at, page_id
), in_time AS (
    SELECT * FROM @input JOIN page_marks USING (page_id) WHERE coalesce(deal_ts >= page_mark, true)
)
SELECT * FROM {{unseen_deals: in_time}}
