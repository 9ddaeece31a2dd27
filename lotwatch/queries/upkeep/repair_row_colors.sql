SELECT * REPLACE ({{repaired_color: deals.row_color}} AS row_color),
    {{repaired_color: deals.row_color}} <> deals.row_color AS changed
FROM deals
