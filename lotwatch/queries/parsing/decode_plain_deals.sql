SELECT row_id, {{is_plain_label: label_text}} AS valid,
    if(valid, {{label_time: label_text}}, NULL) AS deal_ts,
    if(valid, 1, NULL) AS quantity, if(valid, 0, NULL) AS enchant_level, if(valid, '#EEEEEE', NULL) AS row_color
FROM history_rows
