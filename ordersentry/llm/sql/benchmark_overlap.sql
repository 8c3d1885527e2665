WITH texts AS (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT
        item_id,
        least(len(words), 10) AS width,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
), document_windows AS (
    SELECT
        doc_id,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT
        doc_id,
        list_unique(flatten(list(range(start, start + width)))) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM document_windows JOIN item_windows USING (phrase)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0)::BIGINT AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
