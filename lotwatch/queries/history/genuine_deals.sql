SELECT * FROM {{paid_deals}}
WHERE deal_ts NOT IN (TIMESTAMPTZ '1970-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00')
