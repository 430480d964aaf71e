"""DuckDB SQL equivalents of the corpus queries that don't depend on a fitted model, without candidate filtering."""

_LOWERCASE_TEXT_SQL = "translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _tokenise_sql(table: str, pattern: str) -> str:
    return f"(SELECT *, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{pattern}') AS words FROM {table})"


def _ngrams_sql(length: int) -> str:
    """Build SQL for all n-grams of `length` words. A shorter, non-empty text yields a single n-gram."""
    starts_sql = f"range(1, greatest(len(words) - {length} + 1, sign(len(words))) + 1)"
    return f"[words[start : start + {length - 1}] FOR start IN {starts_sql}]"


_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
members AS (SELECT DISTINCT doc_id, unnest({_ngrams_sql(5)}) AS shingle FROM {_tokenise_sql("documents", _WHITESPACE_TOKEN_PATTERN)}),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN members USING (doc_id) GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM members x JOIN members y USING (shingle) GROUP BY ALL)
    JOIN sizes of_a ON of_a.doc_id = a JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * common >= 80 * (of_a.n_shingles + of_b.n_shingles - common)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS {_tokenise_sql("documents", _ALPHANUMERIC_TOKEN_PATTERN)},
windows AS (
    SELECT item_id::VARCHAR AS item, unnest({_ngrams_sql(10)}) AS run FROM {_tokenise_sql("benchmark", _ALPHANUMERIC_TOKEN_PATTERN)}),
places AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[start : start + width - 1] FOR start IN range(1, len(words) + 1)]) AS run
    FROM texts, (SELECT DISTINCT len(run) AS width FROM windows)),
hits AS (SELECT doc_id, item, unnest(range(start, start + len(run))) AS word FROM places JOIN windows USING (run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(ifnull(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
