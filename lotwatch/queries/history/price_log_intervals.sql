WITH observations AS (
    SELECT name, observed_at, arg_max(price, obs_id) AS price
    FROM price_log
    WHERE observed_at IS NOT NULL
    GROUP BY name, observed_at
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY observed_at)
        - row_number() OVER (PARTITION BY name, price ORDER BY observed_at) AS run
    FROM observations
), periods AS (
    SELECT name, price, min(observed_at) AS valid_from, count(*) AS observations FROM runs GROUP BY name, price, run
)
SELECT name, valid_from, lead(valid_from) OVER in_time AS valid_to, price, lag(price) OVER in_time AS previous_price,
    observations
FROM periods
WINDOW in_time AS (PARTITION BY name ORDER BY valid_from)
