SELECT * EXCLUDE (poll_id), poll_id IS NOT NULL AS updated FROM {{items_with_newest_poll}}
