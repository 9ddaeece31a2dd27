-- Without deal_id, which only has to be new.
WITH shown AS {{readable_page_deals}}
SELECT * EXCLUDE (page_id), NULL::VARCHAR AS name FROM {{unseen_deals: shown}}
