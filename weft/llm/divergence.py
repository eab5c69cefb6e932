"""How far the wording of each source lies from that of the others in the same language.

Every source's text becomes a distribution over the terms its language keeps.
Comparing all sources of a language touches every pair of sources and every
term, so the work is dealt as a cube: sources are cut into blocks, terms into
blocks, and a task owns one cell (source block, source block, term block).  It
gets the slices of both source blocks, computes what its terms add to the
divergence of every pair, and these parts are then summed along the term axis.
No task ever holds a whole vocabulary or all sources.

All arithmetic is in whole numbers, probabilities as billionths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.text_arrays import slices, term_column
from weft.session import materialize
from weft.sources.tables import table_path

SOURCE_BLOCK, TERM_BLOCK = 32, 16384
_SLICE = ["lang", "low", "high", "cell", "source", "block", "term", "p", "absent", "vocabulary"]


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term, and documents with it, per language and source.

    Terms are runs of letters and characters beyond ASCII, with only A-Z
    lower-cased.  Null texts, languages and sources count as empty strings.
    Each group also has one row with a null term, so that a group without terms
    is not lost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            words, row = term_column(batch.column("text"))
            words, groups = words.dictionary_encode(), pa.StructArray.from_arrays(
                [batch.column("lang"), batch.column("source")], ["lang", "source"])
            names = sorted({(g["lang"], g["source"]) for g in groups.to_pylist()})
            which = {g: i for i, g in enumerate(names)}
            group = np.array([which[g["lang"], g["source"]] for g in groups.to_pylist()], np.int64)
            size, term = max(1, len(words.dictionary)), words.indices.to_numpy().astype(np.int64)
            pair, n = np.unique(group[row] * size + term, return_counts=True)
            held = np.unique(row * size + term)  # each document's distinct terms
            _, documents = np.unique(group[held // size] * size + held % size, return_counts=True)
            none = [None] * len(names)
            owner = np.r_[pair // size, np.arange(len(names))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[g][i] for g in owner], pa.string()) for i in (0, 1)]
                + [pa.concat_arrays([words.dictionary.take(pa.array(pair % size)), pa.array(none, pa.string())]),
                   pa.array(np.r_[n, np.zeros(len(names), np.int64)]), pa.array(np.r_[documents, np.zeros(len(names), np.int64)])],
                ["lang", "source", "term", "n", "docs"])

    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    parts = plain.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _billionths(count: Column, total: Column) -> Column:
    """``1 + floor(10**9 * count / total)`` for ``count <= total``, in steps that stay within 64 bits."""
    digits, rest = F.when(count == total, 1).otherwise(0).cast("long"), F.when(count == total, 0).otherwise(count).cast("long")
    for _ in range(3):
        whole = F.call_function("div", rest * 1000, total)
        digits, rest = digits * 1000 + whole, rest * 1000 % total
    return digits + 1


def _cell_parts(table: pa.Table) -> pa.Table:
    """What one cell's terms add to the divergence of every pair of sources that it owns."""
    heads = table.filter(pc.is_null(table.column("term")))
    rows = table.filter(pc.is_valid(table.column("term")))
    sources = heads.column("source").to_pylist()
    place = {s: i for i, s in enumerate(sources)}
    absent, block = heads.column("absent").to_numpy(), heads.column("block").to_numpy()
    terms = rows.column("term").combine_chunks().dictionary_encode()
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    p = np.repeat(absent[:, None], len(terms.dictionary), 1)
    p[[place[s] for s in rows.column("source").to_pylist()], terms.indices.to_numpy()] = rows.column("p").to_numpy()
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    found: list[tuple] = []
    for a in range(len(sources)):
        # Within one block every ordered pair is here; between two blocks, the pairs that cross them.
        others = np.flatnonzero((block != block[a]) if low != high else np.arange(len(sources)) != a)
        value = ((p[a] - p[others]) ** 2 // p[others]).sum(1)
        rest = (absent[a] - absent[others]) ** 2 // absent[others]
        found += [(sources[a], sources[b], v, r) for b, v, r in zip(others, value.tolist(), rest.tolist())]
    source, item, value, rest = zip(*found) if found else ((), (), (), ())
    same = lambda x, kind: pa.array([x] * len(found), kind)
    return pa.table({"lang": same(table.column("lang")[0].as_py(), pa.string()), "source": pa.array(source, pa.string()),
                     "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64()), "rest": pa.array(rest, pa.int64()),
                     "terms": same(len(terms.dictionary), pa.int64()),
                     "vocabulary": same(table.column("vocabulary")[0].as_py(), pa.int64())})


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source's wording differs, and by which terms.

    A language keeps the terms that at least ``min_docs`` of its documents hold.
    A term's probability in a source is smoothed by one occurrence, in
    billionths and at least 1.  A term adds ``floor((p - q)**2 / q)``.

    - ``pair``: ``item`` is another source of the language, with probabilities
      ``q``, and ``value`` the sum over all kept terms.  A source without any
      term takes part, and without kept terms all values are 0.
    - ``term``: ``item`` is a term that the source uses more than its language
      as a whole, whose probabilities are ``q``; only the ``top`` of them.

    ``rank`` orders a source's items from the largest value on, equal ones by
    their bytes.  Rows without a document id, or with the same one, each count.
    """
    counts = materialize(term_counts(docs, text, lang, source), "terms")
    per_term = Window.partitionBy("lang", "term")  # one row per source
    kept = (counts.where(F.col("term").isNotNull())
            .select("lang", "source", "term", "n", F.sum("docs").over(per_term).alias("docs"), F.sum("n").over(per_term).alias("all_n"),
                    (F.col("source") == F.min("source").over(per_term)).alias("first"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    kept = materialize(kept, "kept-terms")
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("vocabulary"), F.sum("n").alias("lang_n"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    groups = (counts.where(F.col("term").isNull()).select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", zero("size").alias("size"), zero("vocabulary").alias("vocabulary"), zero("lang_n").alias("lang_n"),
                      F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / SOURCE_BLOCK).alias("block")))
    total = F.greatest(F.col("size") + F.col("vocabulary"), F.lit(1))
    groups = (groups.withColumn("absent", _billionths(F.lit(1).cast("long"), total))
              .withColumn("blocks", F.max("block").over(Window.partitionBy("lang")) + 1)
              .withColumn("cells", F.greatest(F.ceil(F.col("vocabulary") / TERM_BLOCK), F.lit(1)).cast("int")))
    groups = materialize(groups, "sources")
    rows = kept.join(groups, ["lang", "source"]).withColumn("p", _billionths(F.col("n") + 1, total))

    cell = F.pmod(F.xxhash64("term"), F.col("cells")).cast("int")
    heads = groups.withColumn("term", F.lit(None).cast("string")).withColumn("p", F.col("absent")).withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    slices_ = rows.withColumn("cell", cell).select("lang", "source", "term", "p", "absent", "vocabulary", "block", "blocks", "cell").unionByName(
        heads.select("lang", "source", "term", "p", "absent", "vocabulary", "block", "blocks", "cell"))
    copies = slices_.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    copies = copies.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).select(*_SLICE)
    parts = copies.groupBy("lang", "low", "high", "cell").applyInArrow(
        _cell_parts, "lang string, source string, item string, value long, rest long, terms long, vocabulary long")
    unseen = F.first("vocabulary") - F.sum("terms")  # kept terms that neither block holds
    pairs = parts.groupBy("lang", "source", "item").agg((F.sum("value") + unseen * F.first("rest")).alias("value"))

    q = _billionths(F.col("all_n") + 1, F.col("lang_n") + F.col("vocabulary"))
    words = rows.withColumn("q", q).where(F.col("p") > F.col("q")).select(
        "lang", "source", F.col("term").alias("item"),
        F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(words, "term").where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of every source of ``documents`` from the others of its language, and its telling terms."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
