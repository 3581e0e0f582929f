"""Jobs over submitted paragraphs (``paragraphs``) and the tag lexicon (``pos_lexicon``):
tokens, tags, runs and the important (content) words of every paragraph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loom.operators import keywords as ops
from loom.operators.themes import topic_shares
from loom.session import balanced, table_path, work_dir

PARAGRAPH_SCHEMA = "doc_id bigint, submitted_at timestamp, text string"
LEXICON_SCHEMA = "word string, tag string"


def read_paragraphs(spark: SparkSession, path: str, schema: str = PARAGRAPH_SCHEMA) -> DataFrame:
    """Read paragraphs with an explicit schema, never an inferred one."""
    return spark.read.schema(schema).parquet(path)


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return balanced(read_paragraphs(spark, table_path(base_dir, "paragraphs")))


def _lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(LEXICON_SCHEMA).parquet(table_path(base_dir, "pos_lexicon"))


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word, number and punctuation token of every lower-cased paragraph."""
    return ops.word_token_rows(_docs(spark, base_dir))


def distinct_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct tokens of every paragraph in first-seen order."""
    return ops.distinct_token_rows(_docs(spark, base_dir))


def pos_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """A part-of-speech tag for each distinct token of each paragraph."""
    return ops.pos_tag_rows(_docs(spark, base_dir), _lexicon(spark, base_dir))


def tag_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged distinct tokens cut into maximal runs of content words and of junk."""
    return ops.tag_run_rows(_docs(spark, base_dir), _lexicon(spark, base_dir))


def content_word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged distinct tokens whose tag is a content tag."""
    return ops.content_word_rows(_docs(spark, base_dir), _lexicon(spark, base_dir))


def important_words(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lower-cased text and distinct content words of every paragraph, stored as a table."""
    out_dir = out_dir or work_dir(spark, "important-words")
    ops.important_words(_docs(spark, base_dir), _lexicon(spark, base_dir)).write.mode("errorifexists").parquet(
        out_dir
    )
    return spark.read.parquet(out_dir)


def important_word_doc_freq(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each important word, how many paragraphs list it."""
    return ops.word_doc_freq(ops.important_words(_docs(spark, base_dir), _lexicon(spark, base_dir)))


def pos_tag_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged distinct tokens and paragraphs per tag."""
    return ops.tag_distribution(pos_tags(spark, base_dir))


def lexicon_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tokens the lexicon lacks, with paragraph counts and suffix-rule tags."""
    return ops.lexicon_misses(distinct_tokens(spark, base_dir), _lexicon(spark, base_dir))


def ranked_important_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each paragraph's nouns, adjectives, verbs and adverbs, those that set it apart first."""
    return ops.ranked_words(_docs(spark, base_dir), _lexicon(spark, base_dir))


def word_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbouring important words that belong together, as candidates for fixed terms."""
    return ops.word_collocations(_docs(spark, base_dir), _lexicon(spark, base_dir))


def paragraph_topics(spark: SparkSession, base_dir: str, topics: int = 10) -> DataFrame:
    """Topics that run through the paragraphs, and each paragraph's share of them."""
    words = ops.important_words(_docs(spark, base_dir), _lexicon(spark, base_dir))
    return topic_shares(words.select("doc_id", "words"), topics)


# Reference SQL (DuckDB, input tables as views by name) stating what the jobs above
# return; the test suite compares each job with its statement.

TOKEN_RE = r"\p{N}+(?:[.,]\p{N}+)+|[\p{L}\p{M}\p{N}]+(?:['-][\p{L}\p{M}\p{N}]+)*|[^\s\x0B\p{Z}]"

SUFFIX_CASE = r"""CASE
        WHEN NOT regexp_matches(token, '^[\p{L}\p{N}]') THEN 'SYM'
        WHEN regexp_matches(token, '^\p{N}') THEN 'CD'
        WHEN ends_with(token, 'ly') THEN 'RB'
        WHEN ends_with(token, 'ing') THEN 'VBG'
        WHEN ends_with(token, 'ed') THEN 'VBD'
        WHEN ends_with(token, 'est') THEN 'JJS'
        WHEN regexp_matches(token, '(ble|ous|ful|less)$') THEN 'JJ'
        WHEN ends_with(token, 's') THEN 'NNS'
        ELSE 'NN' END"""

CONTENT_LIST = "('NN', 'JJ', 'RB', 'VBD', 'VBG', 'VBN', 'VBP', 'VBZ')"

# Full Unicode lower-casing: capital dotted I becomes i plus a combining dot above.
FULL_LOWER = "lower(replace({0}, chr(304), 'i' || chr(775)))"

TAGS_CTE = (
    """
d AS (
    SELECT doc_id, regexp_extract_all(""" + FULL_LOWER.format("text") + """, '"""
    + TOKEN_RE.replace("'", "''")
    + """') AS toks FROM paragraphs WHERE text IS NOT NULL
),
wt AS (SELECT doc_id, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM d),
fp AS (SELECT doc_id, token, min(pos) AS first_pos FROM wt GROUP BY ALL),
dt AS (SELECT doc_id, token, row_number() OVER (PARTITION BY doc_id ORDER BY first_pos) - 1 AS pos FROM fp),
ft AS (
    SELECT dt.doc_id, dt.pos, dt.token, coalesce(l.tag, """
    + SUFFIX_CASE
    + """) AS first_tag
    FROM dt LEFT JOIN pos_lexicon l ON l.word = dt.token
),
pt AS (
    SELECT doc_id, pos, token,
        CASE WHEN first_tag = 'NN'
             AND lag(first_tag) OVER (PARTITION BY doc_id ORDER BY pos) IN ('TO', 'MD') THEN 'VB'
             ELSE first_tag END AS tag
    FROM ft
),
kw AS (SELECT *, tag IN """
    + CONTENT_LIST
    + """ AS kept FROM pt)"""
)

WORD_TOKENS_SQL = f"WITH {TAGS_CTE}\nSELECT doc_id, pos::INTEGER AS pos, token FROM wt"

DISTINCT_TOKENS_SQL = f"WITH {TAGS_CTE}\nSELECT doc_id, pos::INTEGER AS pos, token FROM dt"

POS_TAGS_SQL = f"WITH {TAGS_CTE}\nSELECT doc_id, pos::INTEGER AS pos, token, tag FROM pt"

TAG_RUNS_SQL = f"""WITH {TAGS_CTE},
ch AS (
    SELECT *, CASE WHEN lag(kept) OVER (PARTITION BY doc_id ORDER BY pos) IS DISTINCT FROM kept
        AND pos > 0 THEN 1 ELSE 0 END AS c
    FROM kw
)
SELECT doc_id, pos::INTEGER AS pos, token, tag, kept,
    sum(c) OVER (PARTITION BY doc_id ORDER BY pos ROWS UNBOUNDED PRECEDING)::BIGINT AS run_id
FROM ch"""

CONTENT_WORD_TOKENS_SQL = f"WITH {TAGS_CTE}\nSELECT doc_id, pos::INTEGER AS pos, token, tag FROM kw WHERE kept"

IMPORTANT_WORDS_SQL = f"""WITH {TAGS_CTE},
iw AS (SELECT doc_id, list(token ORDER BY pos) AS words FROM kw WHERE kept GROUP BY doc_id)
SELECT p.doc_id, {FULL_LOWER.format("p.text")} AS text_lower, coalesce(iw.words, []::VARCHAR[]) AS words
FROM paragraphs p LEFT JOIN iw ON iw.doc_id = p.doc_id"""

IMPORTANT_WORDS_STREAM_SQL = f"""WITH {TAGS_CTE},
iw AS (SELECT doc_id, list(token ORDER BY pos) AS words FROM kw WHERE kept GROUP BY doc_id)
SELECT p.doc_id, coalesce(iw.words, []::VARCHAR[]) AS words
FROM paragraphs p LEFT JOIN iw ON iw.doc_id = p.doc_id"""

IMPORTANT_WORD_DOC_FREQ_SQL = f"""WITH {TAGS_CTE}
SELECT token AS word, count(*) AS docs FROM kw WHERE kept GROUP BY token"""

POS_TAG_DISTRIBUTION_SQL = f"""WITH {TAGS_CTE}
SELECT tag, count(*) AS tokens, count(DISTINCT doc_id) AS docs, tag IN {CONTENT_LIST} AS kept
FROM pt GROUP BY tag"""

LEXICON_MISSES_SQL = f"""WITH {TAGS_CTE}
SELECT token, count(*) AS docs, {SUFFIX_CASE} AS rule_tag
FROM dt WHERE token NOT IN (SELECT word FROM pos_lexicon) GROUP BY token"""

OPEN_CLASS_LIST = """('NN', 'NNS', 'NNP', 'NNPS', 'JJ', 'JJR', 'JJS', 'RB', 'RBR', 'RBS',
        'VB', 'VBD', 'VBG', 'VBN', 'VBP', 'VBZ')"""

RANKED_IMPORTANT_WORDS_SQL = f"""WITH {TAGS_CTE},
kp AS (SELECT doc_id, token AS word FROM pt WHERE tag IN {OPEN_CLASS_LIST}),
tf AS (SELECT doc_id, token AS word, count(*) AS tf FROM wt GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM kp GROUP BY word),
sc AS (
    SELECT doc_id, word, tf, df, round(tf * ln((SELECT count(text) FROM paragraphs) / df), 6) AS score
    FROM kp JOIN tf USING (doc_id, word) JOIN df USING (word)
)
SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word)::INTEGER AS rank FROM sc"""

WORD_COLLOCATIONS_SQL = f"""WITH {TAGS_CTE},
nb AS (
    SELECT x.doc_id, x.token AS first, y.token AS second
    FROM wt x JOIN wt y ON y.doc_id = x.doc_id AND y.pos = x.pos + 1
),
im AS (SELECT doc_id, token FROM kw WHERE kept),
ok AS (
    SELECT DISTINCT first, second FROM nb
    WHERE (doc_id, first) IN (SELECT (doc_id, token) FROM im) AND (doc_id, second) IN (SELECT (doc_id, token) FROM im)
),
c AS (SELECT first, second, count(*)::DOUBLE AS n FROM nb GROUP BY ALL),
m AS (
    SELECT *, sum(n) OVER (PARTITION BY first) AS a, sum(n) OVER (PARTITION BY second) AS b, sum(n) OVER () AS t FROM c
),
o AS (
    SELECT first, second, n, a, b, t, unnest([n, a - n, b - n, t - a - b + n]) AS seen,
        unnest([a * b, a * (t - b), (t - a) * b, (t - a) * (t - b)]) / t AS expected
    FROM m WHERE n * t > a * b
)
SELECT first, second, n::BIGINT AS n, 2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS score
FROM o JOIN ok USING (first, second) GROUP BY first, second, n HAVING score >= 10.83"""
