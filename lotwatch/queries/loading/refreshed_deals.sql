WITH shown AS (SELECT * FROM {{readable_page_deals}} WHERE page_id IN (SELECT page_id FROM {{refreshing_pages}}))
SELECT * FROM {{unseen_deals: shown}}
