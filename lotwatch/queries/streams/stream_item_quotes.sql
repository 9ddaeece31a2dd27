SELECT * FROM {{items_with_newest_poll}}
