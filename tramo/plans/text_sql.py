"""Reference SQL (DuckDB dialect) for the text jobs in :mod:`tramo.plans.text`."""

#: Tokens per line: runs of characters outside the white-space set.
TOKENIZE_LINES = r"""
WITH t AS (SELECT line_no, regexp_extract_all(value, '[^\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+') AS toks FROM text_lines)
SELECT line_no, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS token FROM t
"""

WORD_COUNT = f"SELECT token AS word, count(*) AS count FROM ({TOKENIZE_LINES}) x GROUP BY token"

WORD_FREQUENCY_TOP = f"""
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count
FROM ({WORD_COUNT}) c ORDER BY count DESC, word ASC LIMIT 20
"""
