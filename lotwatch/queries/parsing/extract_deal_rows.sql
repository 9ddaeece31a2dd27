WITH histories AS (
    SELECT *, list_filter(
        list_transform(
            regexp_extract_all(history, '(?s)<tr[ >].*?</tr>'), lambda tr: regexp_extract_all(tr, '(?s)<td[ >].*?</td>')
        ),
        lambda cells: len(cells) >= 2
    ) AS table_rows
    FROM {{item_page_parts}}
), table_rows AS (
    SELECT page_id, item_url, fetched_at, unnest(table_rows) AS cells, generate_subscripts(table_rows, 1) AS place
    FROM histories
)
SELECT page_id, (place - 1)::INTEGER AS row_pos, item_url, fetched_at,
    {{element_text: cells[1]}} AS label_text,
    {{element_text: cells[2]}} AS price_text,
    regexp_extract_all(cells[1], '^<td[^>]* style="([^"]*)"', 1)[1] AS style
FROM table_rows
