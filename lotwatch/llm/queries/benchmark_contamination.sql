WITH texts AS (
    SELECT 'document' AS kind, CAST(doc_id AS VARCHAR) AS id, text FROM documents
    UNION ALL
    SELECT 'item', CAST(item_id AS VARCHAR), text FROM benchmark
),
worded AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS line,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM worded
    WHERE kind = 'item' AND len(words) > 0
),
runs AS (
    SELECT line, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded
    JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(words)
    WHERE kind = 'document'
),
hits AS (
    SELECT line, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT line, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (phrase))
    GROUP BY line
)
SELECT CAST(id AS BIGINT) AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items, sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded
LEFT JOIN hits USING (line)
WHERE kind = 'document'
