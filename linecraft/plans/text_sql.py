"""Reference SQL (DuckDB dialect) for the book-text jobs, over a view ``book_lines``."""

# Characters a cleaned line keeps, and the whitespace stripped from its ends.
_NOT_KEPT = r"[^A-Za-z0-9 \t\n\r\x0B\f]"
_EDGES = r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$"

_CLEAN = f"""
WITH lines AS (SELECT DISTINCT book_id, line_no, line FROM book_lines),
cleaned AS (
  SELECT book_id, line_no, line,
         regexp_replace(lower(regexp_replace(line, '{_NOT_KEPT}', '', 'g')), '{_EDGES}', '', 'g') AS clean
  FROM lines),
tokens AS (
  SELECT book_id, line_no, list_filter(string_split(clean, ' '), lambda t: t <> '') AS toks FROM cleaned),
words AS (SELECT book_id, line_no, unnest(toks) AS word FROM tokens)
"""

NORMALIZE_LINES_SQL = _CLEAN + "SELECT book_id, line_no, clean FROM cleaned"

TOKENIZE_LINES_SQL = _CLEAN + """
SELECT book_id, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS token_no, unnest(toks) AS word
FROM tokens"""

WORD_COUNTS_SQL = _CLEAN + "SELECT word, count(*) AS n FROM words GROUP BY word"

TOP_WORDS_SQL = _CLEAN + """
SELECT word, count(*) AS n, word || ':' || chr(9) || CAST(count(*) AS VARCHAR) AS rendered
FROM words GROUP BY word ORDER BY n DESC, word LIMIT 15"""

RAW_WORD_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT book_id, line_no, line FROM book_lines),
toks AS (SELECT unnest(CASE WHEN line = '' THEN [''] ELSE string_split(line, ' ') END) AS word FROM lines)
SELECT word, count(*) AS n, word || ':' || chr(9) || CAST(count(*) AS VARCHAR) AS rendered
FROM toks GROUP BY word"""

UNIQUE_WORD_COUNT_SQL = _CLEAN + "SELECT count(DISTINCT word) AS unique_words FROM words"

MEAN_WORD_FREQUENCY_SQL = _CLEAN + """
SELECT count(*) AS total_words, count(DISTINCT word) AS unique_words,
       CASE WHEN count(DISTINCT word) > 0 THEN count(*) / count(DISTINCT word) END AS mean_frequency
FROM words"""

PLURAL_WORD_LENGTHS_SQL = _CLEAN + """
SELECT word, word || 's' AS plural, CAST(length(word || 's') AS INTEGER) AS plural_length
FROM (SELECT DISTINCT word FROM words)"""

WORD_LENGTH_DISTRIBUTION_SQL = _CLEAN + """
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS occurrences, count(DISTINCT word) AS distinct_words
FROM words GROUP BY 1 ORDER BY 1"""

BOOK_WORD_STATS_SQL = _CLEAN + """
SELECT l.book_id, l.lines, coalesce(w.total_words, 0) AS total_words, coalesce(w.unique_words, 0) AS unique_words,
       CASE WHEN coalesce(w.unique_words, 0) > 0 THEN w.total_words / w.unique_words END AS mean_frequency
FROM (SELECT book_id, count(*) AS lines FROM lines GROUP BY book_id) l
LEFT JOIN (SELECT book_id, count(*) AS total_words, count(DISTINCT word) AS unique_words
           FROM words GROUP BY book_id) w USING (book_id)"""

TOP_WORDS_PER_BOOK_SQL = _CLEAN + """
SELECT book_id, rank, word, n FROM (
  SELECT book_id, word, n,
         CAST(row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS INTEGER) AS rank
  FROM (SELECT book_id, word, count(*) AS n FROM words GROUP BY book_id, word))
WHERE rank <= 15"""

WORD_BOOK_INDEX_SQL = _CLEAN + """
SELECT word, count(*) AS n, count(DISTINCT book_id) AS n_books, list_sort(list(DISTINCT book_id)) AS book_ids
FROM words GROUP BY word"""

REPEATED_LINE_TEXTS_SQL = f"""
WITH lines AS (SELECT DISTINCT book_id, line_no, line FROM book_lines),
texts AS (SELECT book_id, regexp_replace(line, '{_EDGES}', '', 'g') AS text FROM lines)
SELECT text, count(DISTINCT book_id) AS n_books, count(*) AS n_lines
FROM texts WHERE text <> '' GROUP BY text HAVING count(DISTINCT book_id) >= 2"""

_SIGNATURE = "array_to_string(list_sort(list_transform(range(1, length({w}) + 1), lambda i: substring({w}, i, 1))), '')"

ANAGRAM_GROUPS_SQL = _CLEAN + f"""
SELECT signature, count(*) AS n_words, list_sort(list(word)) AS words
FROM (SELECT word, {_SIGNATURE.format(w='word')} AS signature FROM (SELECT DISTINCT word FROM words))
GROUP BY signature HAVING count(*) >= 2"""

ANAGRAM_PAIR_CHECK_SQL = f"""
SELECT pair_id,
       CASE WHEN a IS NULL OR b IS NULL THEN NULL
            ELSE {_SIGNATURE.format(w='a')} = {_SIGNATURE.format(w='b')} END AS is_anagram
FROM word_pairs"""

NUMBERED_LINES_SQL = """
SELECT n, book_id, line_no, CAST(n AS VARCHAR) || chr(9) || line AS text
FROM (SELECT row_number() OVER (ORDER BY book_id, line_no) AS n, book_id, line_no, line
      FROM (SELECT DISTINCT book_id, line_no, line FROM book_lines))"""

INVERTED_INDEX_SQL = _CLEAN.replace(
    "WITH lines AS (SELECT DISTINCT book_id, line_no, line FROM book_lines)",
    "WITH lines AS (SELECT book_id, row_number() OVER (ORDER BY book_id, line_no) AS line_no, line\n"
    "               FROM (SELECT DISTINCT book_id, line_no, line FROM book_lines))",
) + """
SELECT word, count(DISTINCT line_no) AS n_lines, list_sort(list(DISTINCT line_no)) AS line_nos
FROM words GROUP BY word"""

BOOK_WORD_WEIGHTS_SQL = _CLEAN + """
, counts AS (SELECT book_id, word, count(*) AS n FROM words GROUP BY ALL)
SELECT book_id, word, n, count(*) OVER (PARTITION BY word) AS n_books,
       n / sum(n) OVER (PARTITION BY book_id)
         * ln((SELECT count(DISTINCT book_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts"""

WORD_COLLOCATIONS_SQL = _CLEAN + """
, pairs AS (
  SELECT first_word, second_word, count(*) AS n
  FROM (SELECT unnest(toks[:-2]) AS first_word, unnest(toks[2:]) AS second_word FROM tokens WHERE len(toks) > 1)
  GROUP BY ALL)
SELECT first_word, second_word, n,
       n * (sum(n) OVER ())::DOUBLE
         / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM pairs"""
