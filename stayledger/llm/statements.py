"""DuckDB reference queries that compute expected results independently of the Spark code."""

from stayledger.llm.texts import WORD_PATTERN

_WORDS_SQL = f"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '{WORD_PATTERN}')"""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size,
            unnest([array_to_string(words[n:n + size - 1], ' ')
                    FOR n IN range(1, len(words) - size + 2)]) AS passage
        FROM items WHERE size > 0),
    places AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
            unnest([array_to_string(words[n:n + size - 1], ' ')
                    FOR n IN range(1, len(words) - size + 2)]) AS passage
        FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM places JOIN windows USING (passage))
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        count(word) > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, len(words)"""

# Covers only the license scan columns that do not depend on word frequency.
COMMON_LICENSE_NAMES = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(range(len(words))) AS start,
            unnest([CASE WHEN words[n:n + 1] = ['mit', 'license'] THEN 'mit'
                         WHEN words[n:n + 1] = ['apache', 'license'] THEN 'apache'
                         WHEN words[n:n + 2] = ['general', 'public', 'license'] THEN 'gpl' END
                    FOR n IN range(1, len(words) + 1)]) AS label
        FROM docs WHERE list_contains(words, 'license'))
    SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
        min(start) AS first_word, max(start) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM docs LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
    GROUP BY doc_id, len(words)"""
