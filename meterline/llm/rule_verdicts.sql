WITH texts AS (
    SELECT
        doc_id, lang, source,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed_words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list([place, place + 1, place + 2])))) AS n_repeat_words
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
    GROUP BY doc_id
),
counts AS (
    SELECT
        doc_id, lang, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        n_symbols, len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
),
signals AS (
    SELECT
        doc_id, lang, source,
        unnest(['word_length', 'symbols', 'duplicate_lines', 'repeated_words']) AS rule,
        unnest([word_chars / n_words, n_symbols / n_words, n_dup_lines / n_lines, n_repeat_words / n_words]) AS value,
        unnest([0.5, 0.03, 0.2, 0.12]::DOUBLE[]) AS least_spread
    FROM counts
    WHERE n_words > 0
),
bucketed AS (
    SELECT
        *, 1.01::DOUBLE / 0.99::DOUBLE AS growth,
        CASE WHEN value > 0 THEN 2 * pow(growth, ceil(ln(value) / ln(growth))) / (growth + 1) ELSE 0 END AS rounded
    FROM signals
),
fenced AS (
    SELECT
        *,
        CASE
            WHEN count(*) OVER own >= 30 THEN quantile_disc(rounded, [0.25, 0.75]) OVER own
            WHEN count(*) OVER language >= 30 THEN quantile_disc(rounded, [0.25, 0.75]) OVER language
            ELSE quantile_disc(rounded, [0.25, 0.75]) OVER (PARTITION BY rule)
        END AS quartiles,
        3 * greatest(quartiles[2] - quartiles[1], least_spread) AS margin
    FROM bucketed
    WINDOW own AS (PARTITION BY rule, lang, source), language AS (PARTITION BY rule, lang)
),
outliers AS (
    SELECT doc_id FROM fenced
    WHERE value > quartiles[2] + margin OR (rule = 'word_length' AND value < quartiles[1] - margin)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND doc_id NOT IN (FROM outliers) AS kept
FROM counts
