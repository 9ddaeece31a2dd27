SELECT row_color, count(*) AS deal_count FROM deals GROUP BY row_color ORDER BY deal_count DESC, row_color
