SELECT * FROM price_log WHERE observed_at IS NULL OR observed_at >= TIMESTAMPTZ '2025-03-24 00:00:00+00'
