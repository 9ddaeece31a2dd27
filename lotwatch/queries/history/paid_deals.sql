SELECT * FROM {{priced_deals}} WHERE price > 0 AND quantity > 0
