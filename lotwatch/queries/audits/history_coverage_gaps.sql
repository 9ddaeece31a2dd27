WITH visits AS (
    SELECT item_url, min(deal_ts) AS oldest, max(deal_ts) AS newest
    FROM {{decoded_rows: history_rows}}
    WHERE deal_ts IS NOT NULL
    GROUP BY item_url, fetched_at
), compared AS (
    SELECT item_url,
        max(newest) OVER (
            PARTITION BY item_url ORDER BY oldest ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gap_start,
        oldest AS gap_end
    FROM visits
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds FROM compared WHERE gap_end > gap_start
