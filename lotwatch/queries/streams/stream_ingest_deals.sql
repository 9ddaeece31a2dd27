-- Without deal_id, which only has to be new.
WITH shown AS {{readable_page_deals}}
SELECT * FROM {{deals_page_by_page: shown}}
