"""Jobs over the free-text corpus ``text_lines``.

Each job is a function of ``(spark, data_dir)`` that returns its result as a
DataFrame; jobs with a file output write it to ``out_dir``, or else to a fresh
folder under the checkpoint folder, and return the rows they wrote.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import text_stats
from weft.session import materialize, scratch_path
from weft.sources.sinks import refuse_existing, write_kv_text
from weft.sources.tables import read_table
from weft.sources.text import list_files, read_text_files


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select("line")


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every word: ``word, n``; writes ``word<TAB>n`` files.

    Refuses to run when ``out_dir`` already exists.
    """
    refuse_existing(spark, out_dir)
    counts = materialize(text_stats.word_count(_lines(spark, data_dir)), "word-counts")
    write_kv_text(counts, "word", "n", out_dir or scratch_path(spark, "word-counts-text"), mode="errorifexists")
    return counts


def corpus_phrases_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``first, second, n, score``: the two-word phrases of the corpus, written as Parquet; replaces what ``out_dir`` holds."""
    out_dir = out_dir or scratch_path(spark, "phrases")
    text_stats.phrases(_lines(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def word_count_combined_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count with an explicit per-partition pre-aggregation; same rows."""
    return text_stats.word_count_combined(_lines(spark, data_dir))


def chained_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word count as one chained job with tagged keys: ``key, n``."""
    counts = materialize(text_stats.chained_word_count(_lines(spark, data_dir)), "chained-counts")
    write_kv_text(counts, "key", "n", out_dir or scratch_path(spark, "chained-counts-text"), mode="overwrite")
    return counts


def word_length_mean_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``n, total_length, mean`` over whitespace tokens; writes count and total."""
    result = materialize(text_stats.length_mean(_lines(spark, data_dir)), "length-mean")
    write_kv_text(result, "n", "total_length", out_dir or scratch_path(spark, "length-mean-text"), mode="overwrite")
    return result


def word_length_stddev_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``n, total_length, total_square, stddev`` (population); writes the sums."""
    result = materialize(text_stats.length_stddev(_lines(spark, data_dir)), "length-stddev")
    sums = F.concat_ws("\t", F.col("total_length").cast("string"), F.col("total_square").cast("string"))
    write_kv_text(result, "n", sums, out_dir or scratch_path(spark, "length-stddev-text"), mode="overwrite")
    return result


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``length, n``: tokens of each length."""
    return text_stats.length_histogram(_lines(spark, data_dir))


def word_length_median_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact ``median`` token length; writes the histogram as ``length<TAB>count``."""
    hist = materialize(text_stats.length_histogram(_lines(spark, data_dir)), "length-histogram")
    write_kv_text(hist.orderBy("length"), "length", "n", out_dir or scratch_path(spark, "length-histogram-text"),
                  mode="overwrite")
    return text_stats.median_from_histogram(hist)


def mean_length_by_initial_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``initial, initial_code, mean``; writes ``initial_code<TAB>mean``."""
    result = materialize(text_stats.mean_length_by_initial(_lines(spark, data_dir)), "initials")
    write_kv_text(result, "initial_code", "mean", out_dir or scratch_path(spark, "initials-text"), mode="overwrite")
    return result


def file_line_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, files, lines``: non-empty lines per source file, plus totals."""
    df = read_table(spark, data_dir, "text_lines").select("file_path", "line")
    return text_stats.file_line_counts(df)


def file_line_counts_in_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``path, files, lines`` for the text files under ``root`` (recursively) matching ``glob``.

    Empty files count as files with no lines; whitespace-only lines count.
    """
    lines = read_text_files(spark, root, glob, recursive=True)
    counted = text_stats.file_line_counts(lines).where(F.col("path").isNotNull())
    files = list_files(spark, root, glob, recursive=True).select(F.col("file_path").alias("path"))
    per_file = files.join(counted, "path", "left").select(
        "path", F.lit(1).cast("long").alias("files"), F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
    return text_stats.with_totals(per_file)


def search_index_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``file_path, word, n, files, weight``: the corpus as an inverted index, written as Parquet by word.

    Refuses to run when ``out_dir`` already exists.
    """
    refuse_existing(spark, out_dir)
    out_dir = out_dir or scratch_path(spark, "search-index")
    index = text_stats.search_index(read_table(spark, data_dir, "text_lines").select("file_path", "line"), "file_path")
    # Ranges of words, not one word per task: a search reads few files, and a word that all files hold spans several.
    index.repartitionByRange("word", "file_path").sortWithinPartitions("word", "file_path").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, word, n``: the hundred most frequent words."""
    return text_stats.top_words(text_stats.word_count(_lines(spark, data_dir)), 100)


def approx_word_length_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """``median`` (int) token length within a 0.01% rank error."""
    return text_stats.approx_length_median(_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_words``: HyperLogLog++ estimate, 1% relative standard error."""
    return text_stats.approx_distinct_words(_lines(spark, data_dir))


# Plain-SQL statements of the same results, over the raw tables by name.
_WORDS_SQL = """
    SELECT lower(w) AS word
    FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9]+')) AS w FROM text_lines)
"""
_TOKENS_SQL = """
    SELECT t AS token,
           CAST(length(t) + length(regexp_replace(t, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
    FROM (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS t FROM text_lines)
"""

WORD_COUNT_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({_WORDS_SQL}) GROUP BY word"

SEARCH_INDEX_SQL = """
    WITH postings AS (
        SELECT file_path, lower(w) AS word, count(*) AS n
        FROM (SELECT file_path, unnest(regexp_extract_all(line, '[A-Za-z0-9]+')) AS w FROM text_lines) GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY word) AS files,
           n * ln((SELECT count(DISTINCT file_path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
    FROM postings
"""

CHAINED_WORD_COUNT_SQL = f"""
    SELECT word || ' [ 1 ] [ 1 ] [ ' || n || ' ] [ ' || n || ' ]' AS key, n
    FROM ({WORD_COUNT_SQL})
"""

WORD_LENGTH_HISTOGRAM_SQL = f"SELECT length, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS_SQL}) GROUP BY length"

WORD_LENGTH_MEAN_SQL = f"""
    SELECT CAST(count(*) AS BIGINT) AS n,
           CAST(coalesce(sum(length), 0) AS BIGINT) AS total_length,
           CAST(sum(length) AS DOUBLE) / nullif(count(*), 0) AS mean
    FROM ({_TOKENS_SQL})
"""

WORD_LENGTH_STDDEV_SQL = f"""
    SELECT n, total_length, total_square,
           sqrt(greatest(total_square::DOUBLE / nullif(n, 0) - pow(total_length::DOUBLE / nullif(n, 0), 2), 0))
               AS stddev
    FROM (SELECT CAST(count(*) AS BIGINT) AS n,
                 CAST(coalesce(sum(length), 0) AS BIGINT) AS total_length,
                 CAST(coalesce(sum(length::BIGINT * length), 0) AS BIGINT) AS total_square
          FROM ({_TOKENS_SQL}))
"""

WORD_LENGTH_MEDIAN_SQL = f"SELECT CAST(quantile_cont(length, 0.5) AS DOUBLE) AS median FROM ({_TOKENS_SQL})"

MEAN_LENGTH_BY_INITIAL_SQL = f"""
    SELECT upper(substr(token, 1, 1)) AS initial,
           CAST(ascii(upper(substr(token, 1, 1))) AS INTEGER) AS initial_code,
           avg(length) AS mean
    FROM ({_TOKENS_SQL})
    WHERE regexp_matches(token, '^[A-Za-z]')
    GROUP BY 1, 2
"""

FILE_LINE_COUNTS_SQL = """
    WITH per_file AS (
        SELECT file_path AS path, CAST(1 AS BIGINT) AS files,
               CAST(count(*) FILTER (WHERE length(line) > 0) AS BIGINT) AS lines
        FROM text_lines GROUP BY file_path)
    SELECT * FROM per_file
    UNION ALL
    SELECT NULL, CAST(count(*) AS BIGINT), CAST(coalesce(sum(lines), 0) AS BIGINT) FROM per_file
"""

TOP_WORDS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
    FROM ({WORD_COUNT_SQL})
    ORDER BY n DESC, word
    LIMIT 100
"""
PHRASES_SQL = """
    WITH w AS (SELECT regexp_extract_all(line, '[A-Za-z0-9]+') AS w FROM text_lines),
    spots AS (SELECT w, unnest(range(1, len(w))) AS i FROM w),
    p AS (SELECT lower(w[i]) AS first, lower(w[i + 1]) AS second, count(*)::DOUBLE AS n FROM spots GROUP BY ALL),
    m AS (SELECT *, sum(n) OVER (PARTITION BY first) AS a, sum(n) OVER (PARTITION BY second) AS b, sum(n) OVER () AS t FROM p),
    cells AS (SELECT *, unnest([n, a - n, b - n, t - a - b + n]) AS o,
                     unnest([a * b / t, a * (t - b) / t, (t - a) * b / t, (t - a) * (t - b) / t]) AS e FROM m)
    SELECT first, second, n::BIGINT AS n, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
    FROM cells WHERE n > a * b / t GROUP BY first, second, n HAVING score > 10.83
"""
