-- The text @input as an exact decimal if it holds only a number, spacing and the currency sign.
try_cast(regexp_extract(
    replace(replace({{trimmed_text: replace(replace(@input, '&nbsp;', ''), '₽', '')}}, ' ', ''), ',', '.'),
    '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
) AS DECIMAL(38, 10))
