SELECT item_url, name, last_updated,
    (epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - epoch_us(last_updated)) / 60e6 AS age_minutes
FROM {{select_watchlist}}
WHERE last_updated IS NULL OR last_updated <= TIMESTAMPTZ '2025-03-30 23:00:00+00'
