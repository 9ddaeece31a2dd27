SELECT row_id, deal_ts, quantity, enchant_level, label_status,
    CASE label_status
        WHEN 'no_match' THEN TIMESTAMPTZ '2025-01-01 00:00:00+00'
        WHEN 'bad_date' THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
        ELSE deal_ts
    END AS fallback_ts
FROM {{decoded_rows: history_rows}}
