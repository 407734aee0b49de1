WITH worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT kind, id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest(list_transform(
            generate_series(1, len(words) - width + 1), lambda i: array_to_string(words[i:i + width - 1], ' ')
        )) AS run
    FROM worded JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), covered AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.place, document.place + item.width)) AS place
    FROM runs document JOIN runs item USING (run)
    WHERE document.kind = 'document' AND item.kind = 'item'
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM worded LEFT JOIN covered USING (id)
WHERE kind = 'document'
GROUP BY id
