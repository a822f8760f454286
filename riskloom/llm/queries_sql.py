"""Brute-force DuckDB SQL versions of the exact text reports, used as reference results in tests."""

_SPACE = r"\x20\x09-\x0D"


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _split_words(expr: str) -> str:
    return f"regexp_extract_all(coalesce({expr}, ''), '[^{_SPACE}]+')"


def _word_windows_cte(length: int) -> str:
    """Build the ``placed`` CTE: one row per word, with the ``length``-word ``phrase`` starting there, or null."""
    return f"""
    texts AS (SELECT doc_id, {_split_words("text")} AS words FROM documents),
    numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    placed AS (
        SELECT *, CASE WHEN count(*) OVER ahead = {length} THEN string_agg(word, ' ') OVER ahead END AS phrase
        FROM numbered
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
    )"""


_LINES_CTE = """
    lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )"""

LINE_DEDUP = f"""
WITH {_LINES_CTE},
keyed AS (SELECT *, {_ascii_lower(f"regexp_replace(line, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')")} AS key FROM lines),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

TEXT_STATISTICS = f"""
WITH {_LINES_CTE}, {_word_windows_cte(8)},
repeated AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeats FROM placed),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS hit FROM repeated),
counted AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(length(regexp_replace(word, '[^#*$%&|<>]', '', 'g'))), 0)::BIGINT AS n_symbols,
        count(*) FILTER (hit) AS n_repeat_words
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
),
doubled AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n FROM lines WHERE regexp_matches(line, '[^{_SPACE}]') GROUP BY 1
)
SELECT doc_id, n_words, word_chars, n_symbols, coalesce(n, 0) AS n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counted LEFT JOIN doubled USING (doc_id)
"""

SUBSTRING_DEDUP = f"""
WITH {_word_windows_cte(50)},
copied AS (SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_copy FROM placed),
marked AS (SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM copied)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_split_words(_ascii_lower("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS two, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
),
links AS MATERIALIZED (
    SELECT one, two FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = two
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, two FROM reach JOIN links ON other = one)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
