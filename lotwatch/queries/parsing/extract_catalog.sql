WITH pages AS (
    -- Each piece after the first starts at a card and runs to the next one.
    SELECT page_id, fetched_at, string_split(
        regexp_replace(markup, '<[^>]* class="([^"]* )?contentItem[ "]', chr(1) || '\0', 'g'), chr(1)
    )[2:] AS pieces
    FROM {{visible_markup}}
    WHERE NOT is_item_page
), cards AS (
    SELECT page_id, fetched_at, unnest(pieces) AS card, generate_subscripts(pieces, 1) AS place FROM pages
), parts AS (
    SELECT *, regexp_extract_all(card, '^<[^>]* onclick="([^"]*)"', 1)[1] AS onclick,
        regexp_extract_all(card, '(?s) class="(?:[^"]* )?nameItemText[ "][^>]*>(.*?)</(?:span|p)>', 1)[1] AS title
    FROM cards
)
SELECT page_id, (place - 1)::INTEGER AS card_pos, fetched_at,
    replace(replace(onclick, 'selectItem(''', ''), ''')', '') AS item_id,
    {{element_text: title}} AS name,
    'https://market.example/auction?item=' || item_id AS item_url
FROM parts
