WITH quotes AS MATERIALIZED {{polled_quotes}}
SELECT * FROM quotes SEMI JOIN {{hourly_fetch_times: quotes}} USING (item_url, fetched_at)
QUALIFY poll_id = min(poll_id) OVER (PARTITION BY item_url, fetched_at)
