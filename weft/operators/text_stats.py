"""Word counts and token-length statistics over a column of text.

Each statistic is one lazy plan: scan, generate tokens, partial aggregate on
the map side, exchange, final aggregate.  Scalars (mean, deviation, median) are
derived from additive sums or from the small length histogram, so no token is
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.functions.text import alnum_words, tag, utf16_length, whitespace_tokens
from weft.session import materialize


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """One row per lower-cased ASCII alphanumeric word: ``word``."""
    return df.select(F.explode(alnum_words(text)).alias("word"))


def tokens(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """One row per whitespace token: ``token`` and ``length`` in UTF-16 units."""
    toks = df.select(F.explode(whitespace_tokens(text)).alias("token"))
    return toks.select("token", utf16_length("token").alias("length"))


def word_count(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """``word, n``: occurrences of each word.  Spark combines on the map side."""
    return words(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def search_index(df: DataFrame, document: str, text: Column | str = "line") -> DataFrame:
    """``<document>, word, n, files, weight``: an inverted index with TF-IDF weights.

    ``n``: occurrences of the word in the document; ``files``: documents that
    hold it; ``weight``: ``n * ln(all documents / files)``, so a word that every
    document holds weighs nothing.  Rows with the same ``document`` are one
    document, and documents without any word count among all of them.

    The postings are written before the words' totals are joined back, so that
    adaptive execution can split a word which nearly every document holds.
    """
    words_ = df.select(document, F.explode(alnum_words(text)).alias("word"))
    postings = materialize(words_.groupBy(document, "word").agg(F.count(F.lit(1)).alias("n")), "postings")
    totals = materialize(postings.groupBy("word").agg(F.count(F.lit(1)).alias("files")), "word-files")
    size = df.select(document).distinct().count()
    return postings.join(totals, "word").select(document, "word", "n", "files", (F.col("n") * F.log(F.lit(float(size)) / F.col("files"))).alias("weight"))


def phrases(df: DataFrame, text: Column | str = "line", least_score: float = 10.83) -> DataFrame:
    """``first, second, n, score``: neighbouring words that occur together more often than chance.

    ``score`` is the log-likelihood ratio of the pair against independent words
    (Dunning, "Accurate Methods for the Statistics of Surprise and Coincidence",
    1993); 10.83 is passed by chance once in a thousand.  Pairs are counted once
    and written; how often a word comes first or second is summed from those
    counts, so no common word meets in one task as often as it occurs.
    """
    listed = df.select(alnum_words(text).alias("w"))
    rest = F.greatest(F.size("w") - 1, F.lit(0))
    pair = F.zip_with(F.slice("w", 1, rest), F.slice("w", 2, rest), lambda x, y: F.struct(x.alias("first"), y.alias("second")))
    counts = materialize(listed.select(F.explode(pair).alias("p")).groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("n")), "pairs")
    total = F.lit(float(counts.agg(F.sum("n")).first()[0] or 0))
    a, b, n = (F.col(c).cast("double") for c in ("a", "b", "n"))
    more = n - a * b / total  # all four cells differ from what chance gives by as much

    def cell(seen: Column, row: Column, column: Column, differs: Column) -> Column:
        return F.when(seen > 0, seen * F.log1p(differs / (row * column / total))).otherwise(0.0)

    score = 2 * (cell(n, a, b, more) + cell(a - n, a, total - b, -more)
                 + cell(b - n, total - a, b, -more) + cell(total - a - b + n, total - a, total - b, more))
    return (counts.join(counts.groupBy("first").agg(F.sum("n").alias("a")), "first")
            .join(counts.groupBy("second").agg(F.sum("n").alias("b")), "second")
            .where(more > 0).select("first", "second", "n", score.alias("score")).where(F.col("score") > least_score))


def word_count_combined(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """``word, n`` counted in two phases: per input partition, then per word.

    The plan's partial aggregation is the combiner: each task sums its own
    words in a hash map before the exchange, so only one row per word and task
    is shuffled, and a very frequent word costs no more network than a rare
    one.  (Grouping on the partition id as well would add a second exchange.)
    The rows equal :func:`word_count`.
    """
    counted = words(df, text).groupBy("word").agg(F.sum(F.lit(1)).cast("long").alias("n"))
    return counted


def chained_word_count(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """``key, n`` where key is ``word [ 1 ] [ 1 ] [ n ] [ n ]``.

    The chain is: tokenise, tag the key with the value twice, sum per tagged key,
    then tag the key with the sum twice.  It runs as one job of pipelined
    projections around a single aggregation.
    """
    ones = words(df, text).select(F.col("word").alias("key"), F.lit(1).cast("long").alias("n"))
    tagged = ones.withColumn("key", tag("key", "n")).withColumn("key", tag("key", "n"))
    summed = tagged.groupBy("key").agg(F.sum("n").cast("long").alias("n"))
    return summed.withColumn("key", tag("key", "n")).withColumn("key", tag("key", "n"))


def strip_tags(key: Column | str) -> Column:
    """Recover the word from a chained key by dropping its `` [ … ]`` tags."""
    return F.regexp_replace(_col(key), r"( \[ [^\]]* \])+$", "")


def length_histogram(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """``length, n``: number of tokens of each length."""
    return tokens(df, text).groupBy("length").agg(F.count(F.lit(1)).alias("n"))


def length_moments(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """One row: ``n, total_length, total_square`` over all tokens (0 when empty)."""
    t = tokens(df, text)
    length = F.col("length").cast("long")
    return t.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(length), F.lit(0)).cast("long").alias("total_length"),
        F.coalesce(F.sum(length * length), F.lit(0)).cast("long").alias("total_square"),
    )


def length_mean(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """One row: ``n, total_length, mean``; mean is null with no tokens."""
    m = length_moments(df, text)
    return m.select("n", "total_length", F.try_divide(F.col("total_length"), F.col("n")).cast("double").alias("mean"))


def length_stddev(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """One row: ``n, total_length, total_square, stddev`` (population form)."""
    m = length_moments(df, text)
    mean = F.try_divide(F.col("total_length"), F.col("n")).cast("double")
    mean_sq = F.try_divide(F.col("total_square"), F.col("n")).cast("double")
    # Rounding can push the difference a hair below zero when all lengths agree.
    variance = F.when(F.col("n") > 0, F.greatest(mean_sq - mean * mean, F.lit(0.0)))
    return m.select("n", "total_length", "total_square", F.sqrt(variance).alias("stddev"))


def median_from_histogram(hist: DataFrame, value: str = "length", count: str = "n") -> DataFrame:
    """One row: ``median`` of a weighted histogram, exact.

    With N values sorted, the median is the mean of the values at 1-based ranks
    ``(N+1) >> 1`` and ``(N+2) >> 1``; null when N is 0.  The percentile buffer
    holds one entry per distinct value, never per token.
    """
    return hist.agg(F.percentile(F.col(value), F.lit(0.5), F.col(count)).cast("double").alias("median"))


def length_median(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """One row: exact ``median`` token length."""
    return median_from_histogram(length_histogram(df, text))


def approx_length_median(df: DataFrame, text: Column | str = "line", accuracy: int = 10000) -> DataFrame:
    """One row: ``median`` (int) within a rank error of ``1 / accuracy``."""
    t = tokens(df, text)
    return t.agg(F.percentile_approx("length", 0.5, accuracy).cast("int").alias("median"))


def approx_distinct_words(df: DataFrame, text: Column | str = "line", rsd: float = 0.01) -> DataFrame:
    """One row: ``distinct_words``, a HyperLogLog++ estimate."""
    return words(df, text).agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def mean_length_by_initial(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """``initial, initial_code, mean`` for tokens starting with an ASCII letter."""
    t = tokens(df, text).where(F.col("token").rlike("^[A-Za-z]"))
    initial = F.upper(F.substring("token", 1, 1))
    return (
        t.select(initial.alias("initial"), "length")
        .groupBy("initial")
        .agg(F.avg("length").alias("mean"))
        .select("initial", F.ascii("initial").cast("int").alias("initial_code"), "mean")
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words, ties by word.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps its
    best ``k`` rows and only those meet in the final task.
    """
    best = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    # The window runs over at most k rows.
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def file_line_counts(df: DataFrame, path: str = "file_path", line: str = "line") -> DataFrame:
    """``path, files, lines``: non-empty lines per file, plus a totals row.

    Whitespace-only lines count; empty and null lines do not.  The totals row has
    a null path, the number of files and the sum of lines.
    """
    per_file = df.groupBy(F.col(path).alias("path")).agg(
        F.lit(1).cast("long").alias("files"),
        F.count_if(F.coalesce(F.length(line) > 0, F.lit(False))).cast("long").alias("lines"),
    )
    return with_totals(per_file)


def with_totals(per_file: DataFrame) -> DataFrame:
    """``per_file`` (``path, files, lines``) plus a row with null path and the sums."""
    totals = per_file.agg(
        F.lit(None).cast("string").alias("path"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
    )
    return per_file.unionByName(totals)
