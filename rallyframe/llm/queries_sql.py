"""Reference implementations of three corpus queries in DuckDB SQL.

Assumes ``doc_id`` is a unique key of ``documents``.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _build_window_ctes(text_expr: str, width: int) -> str:
    """Build the CTEs ``lists`` (word arrays), ``words`` (by position) and ``windows`` (n-grams)."""
    return f"""
    lists AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text_expr)} AS list
              FROM documents),
    words AS (SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place FROM lists),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelled
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
        QUALIFY count(*) OVER ahead = {width})"""


NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_build_window_ctes(_LOWER_ASCII_SQL, 5)},
shingles AS (
    SELECT doc_id, spelled FROM windows
    UNION SELECT doc_id, array_to_string(list, ' ') FROM lists WHERE len(list) BETWEEN 1 AND 4),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized a JOIN sized b USING (spelled)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH {_build_window_ctes("text", 13)},
repeats AS (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY spelled) < doc_id),
removed AS (SELECT DISTINCT doc_id, place + unnest(range(13)) AS place, true AS gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH {_build_window_ctes("text", 8)},
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
covered AS (SELECT DISTINCT doc_id, place + unnest(range(8)) AS place FROM repeats),
measured AS (
    SELECT doc_id,
        [l FOR l IN string_split(text, chr(10)) IF len({_WORDS_SQL.format("l")}) > 0] AS lines,
        len(list) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(*) FROM covered WHERE covered.doc_id = lists.doc_id) AS n_repeat_words,
        len([w FOR w IN list IF NOT regexp_matches(w, '\pL')]) AS n_letterless_words,
        len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals
    FROM lists),
ledger AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (100 * n_symbols > 25 * n_words)::INT
        + 8 * (100 * n_letterless_words > 30 * n_words)::INT
        + 16 * (100 * n_capitals > 50 * word_chars)::INT
        + 32 * (100 * n_dup_lines > 30 * len(lines))::INT
        + 64 * (word_chars < 3 * n_words)::INT
        + 128 * (word_chars > 12 * n_words)::INT AS failures
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures & 3 > 0 AS base_failed, failures & 31 = 0 AND bit_count(failures) <= 1 AS kept,
    failures, '2-standard' AS policy
FROM ledger
"""
