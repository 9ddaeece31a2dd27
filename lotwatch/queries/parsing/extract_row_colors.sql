SELECT row_id, row_color, {{trimmed_text: string_split(split_part(style, ';', 1), ':')[2]}} AS first_color
FROM {{decoded_rows: history_rows}}
