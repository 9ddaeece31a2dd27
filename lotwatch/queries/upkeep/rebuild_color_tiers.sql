SELECT row_number() OVER (ORDER BY sort_order NULLS LAST, tiers.tier_id) AS tier_id, tier_name, row_color, sort_order,
    count(deal_id) AS deal_count, count(DISTINCT item_url) AS item_count
FROM color_tiers AS tiers LEFT JOIN deals USING (row_color)
GROUP BY tiers.tier_id, tier_name, row_color, sort_order
