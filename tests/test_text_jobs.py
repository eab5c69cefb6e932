"""Text jobs against their plain-SQL statements, and small exact cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from weft.operators import text_stats
from weft.plans import text_jobs as tj

CASES = [
    (tj.word_count_job, tj.WORD_COUNT_SQL, 6),
    (tj.word_count_combined_job, tj.WORD_COUNT_SQL, 6),
    (tj.chained_word_count_job, tj.CHAINED_WORD_COUNT_SQL, 6),
    (tj.word_length_histogram, tj.WORD_LENGTH_HISTOGRAM_SQL, 6),
    (tj.word_length_mean_job, tj.WORD_LENGTH_MEAN_SQL, 9),
    (tj.word_length_stddev_job, tj.WORD_LENGTH_STDDEV_SQL, 9),
    (tj.word_length_median_job, tj.WORD_LENGTH_MEDIAN_SQL, 9),
    (tj.mean_length_by_initial_job, tj.MEAN_LENGTH_BY_INITIAL_SQL, 9),
    (tj.file_line_counts_job, tj.FILE_LINE_COUNTS_SQL, 6),
    (tj.top_words, tj.TOP_WORDS_SQL, 6),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, digits, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, digits)


def _lines(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_small_word_count(spark):
    df = _lines(spark, "An ant, an 8-bit", None, "Don't café Kelvin")
    got = {r.word: r.n for r in text_stats.word_count(df).collect()}
    assert got == {"an": 2, "ant": 1, "8": 1, "bit": 1, "don": 1, "t": 1, "caf": 1, "elvin": 1}


def test_small_chained(spark):
    got = {r.key: r.n for r in text_stats.chained_word_count(_lines(spark, "An ant, an 8-bit")).collect()}
    assert got["an [ 1 ] [ 1 ] [ 2 ] [ 2 ]"] == 2
    assert got["bit [ 1 ] [ 1 ] [ 1 ] [ 1 ]"] == 1
    stripped = text_stats.chained_word_count(_lines(spark, "An ant, an 8-bit")).select(
        text_stats.strip_tags("key").alias("word"), "n")
    assert sorted(stripped.collect()) == sorted(text_stats.word_count(_lines(spark, "An ant, an 8-bit")).collect())


def test_small_length_stats(spark):
    df = _lines(spark, "An ant, an 8-bit")
    m = text_stats.length_mean(df).first()
    assert (m.n, m.total_length, m.mean) == (4, 13, 3.25)
    assert text_stats.length_median(df).first().median == 3.0
    s = text_stats.length_stddev(df).first()
    assert abs(s.stddev - 1.6875 ** 0.5) < 1e-12
    a7 = text_stats.mean_length_by_initial(df).collect()
    assert [(r.initial, r.initial_code, round(r.mean, 9)) for r in a7] == [("A", 65, round(8 / 3, 9))]


def test_utf16_lengths_and_separators(spark):
    # A character above U+FFFF counts 2; a no-break space does not separate.
    df = _lines(spark, "\U0001F600x a b\tc\fd\re")
    hist = {r.length: r.n for r in text_stats.length_histogram(df).collect()}
    assert hist == {3: 2, 1: 3}


def test_empty_input(spark):
    df = _lines(spark, None, "", "   ")
    m = text_stats.length_stddev(df).first()
    assert (m.n, m.total_length, m.total_square, m.stddev) == (0, 0, 0, None)
    assert text_stats.length_median(df).first().median is None
    assert text_stats.length_mean(df).first().mean is None


def test_word_count_job_writes_and_refuses_existing(spark, sf0001, scratch):
    out = os.path.join(scratch, "wc")
    counts = tj.word_count_job(spark, sf0001, out)
    written = spark.read.text(out).select(F.split("value", "\t").alias("p"))
    got = sorted((r.p[0], int(r.p[1])) for r in written.collect())
    assert got == sorted((r.word, r.n) for r in counts.collect())
    with pytest.raises(Exception):
        tj.word_count_job(spark, sf0001, out)


def test_median_job_writes_histogram(spark, sf0001, scratch):
    out = os.path.join(scratch, "hist")
    tj.word_length_median_job(spark, sf0001, out)
    tj.word_length_median_job(spark, sf0001, out)  # replaces earlier output
    lines = [r.value.split("\t") for r in spark.read.text(out).collect()]
    hist = tj.word_length_histogram(spark, sf0001)
    assert sorted((int(a), int(b)) for a, b in lines) == sorted((r.length, r.n) for r in hist.collect())


def test_approximations(spark, sf001):
    exact = tj.word_count_job(spark, sf001).count()
    est = tj.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact
    hist = {r.length: r.n for r in tj.word_length_histogram(spark, sf001).collect()}
    n = sum(hist.values())
    med = tj.approx_word_length_median(spark, sf001).first().median
    below = sum(c for length, c in hist.items() if length < med)
    above = sum(c for length, c in hist.items() if length > med)
    assert med in hist and below <= n / 2 + 0.01 * n and above <= n / 2 + 0.01 * n


def test_combined_count_pre_aggregates_before_its_one_exchange(spark, sf0001):
    plan = tj.word_count_combined_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("partial_sum") > plan.index("Exchange")  # printed top-down: partial below the exchange


def test_line_counts_over_raw_files_include_empty_files(spark, scratch):
    root = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(root, "sub"))
    files = {"a.txt": "x\n\n  \ny\n", "empty.txt": "", os.path.join("sub", "b.txt"): "1\n2", "c.log": "skip\n"}
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = tj.file_line_counts_in_files(spark, root, "*.txt").collect()
    got = {(os.path.basename(r.path) if r.path else None): (r.files, r.lines) for r in rows}
    assert got == {"a.txt": (1, 3), "empty.txt": (1, 0), "b.txt": (1, 2), None: (3, 5)}


def test_phrases_match_their_sql_and_odd_lines_give_none(spark, sf0001, scratch):
    assert_same(tj.corpus_phrases_job(spark, sf0001, f"{scratch}/phrases"), duck(sf0001), tj.PHRASES_SQL)
    lines = spark.createDataFrame([(None,), ("",), ("word",)], "line string")
    assert text_stats.phrases(lines).count() == 0
