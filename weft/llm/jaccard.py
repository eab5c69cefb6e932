"""Near-duplicate documents: all links between documents whose word shingles overlap enough.

A parity sketch finds the candidates.  A document's shingles are spread over
the parts of a sketch, each part holding the exclusive-or of its shingles'
hashes.  A shingle that only one of two documents has changes one part at most,
so the number of parts that differ (their Hamming distance) is never more than
the number of shingles that differ.  Documents that may link therefore agree on
more parts than a known minimum: the pigeonhole principle turns the similarity
into equality of parts, within bands of similar set sizes.

Parts that no other document has are counted, and rule most documents out.
Among the rest, each document keeps just enough of its shared parts, those with
the lowest hashes, that linked documents have one in common.  Documents that
share a kept part, directly or in steps, are compared by their full shingle sets.  Equal sets are compared once,
as a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.key_match import bucket_count, codes, in_matches, matched_keys
from weft.llm.text_arrays import hashed_words, mix, slices
from weft.operators.algorithms import connected_components
from weft.session import carry_folder, free_shuffles, materialize, release
from weft.sources.tables import table_path

_U = np.uint64


def _bands(pct: int) -> np.ndarray:
    """Lower bounds of size bands such that two linked sets lie in the same band or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 2**40:
        bounds.append(bounds[-1] * 100 // pct + 1)
    return np.array(bounds)


def _shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hashes, row, sizes``: each text's distinct shingles in ascending order, and their number.

    A text of fewer than ``n`` words has its whole word sequence as its one shingle.
    """
    words = hashed_words(texts, lower=True)
    hashes, at = words.windows(n)
    row = np.searchsorted(words.first, at, "right") - 1
    for k in range(1, n):
        short, start = words.windows(k)
        which = np.searchsorted(words.first, start, "right") - 1
        whole = words.counts[which] == k
        hashes, row = np.r_[hashes, short[whole]], np.r_[row, which[whole]]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    if len(hashes):
        fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])]
        hashes, row = hashes[fresh], row[fresh]
    return hashes, row, np.bincount(row, minlength=len(texts))


def _parts(hashes: np.ndarray, row: np.ndarray, sizes: np.ndarray, pct: int) -> Iterator[tuple]:
    """``keys, row, most_differing`` for a document's two roles: the smaller set of a pair, then the larger.

    The pair's smaller set names the band that both use.  ``most_differing``
    is, for every document, how many shingles may differ from a linked partner.
    Sketches of small sets give every shingle its own part.
    """
    bounds = _bands(pct)
    own = np.searchsorted(bounds, np.maximum(sizes, 1), "right") - 1
    for band, most in ((own, sizes * (100 - pct) // pct), (own - 1, 2 * sizes * (100 - pct) // (100 + pct))):
        low = bounds[np.maximum(band, 0)]
        parts = np.where(low < 128, 0, np.ceil(0.45 * low + 2 * np.sqrt(low))).astype(np.uint64)[row]
        tag = mix((band + 2).astype(np.uint64))[row]
        part = np.where(parts > 0, ((hashes >> _U(32)) * parts) >> _U(32), hashes)
        used = band[row] >= 0
        part, tag, value, owner = part[used], tag[used], mix(hashes[used]), row[used]
        if len(part):
            starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
            value = np.bitwise_xor.reduceat(value, starts)
            part, tag, owner = part[starts], tag[starts], owner[starts]
        if (np.bincount(owner, minlength=len(sizes)) <= most)[(sizes > 0) & (band >= 0)].any():
            raise RuntimeError("a sketch has too few parts in use to find all links")
        yield mix(value ^ mix(part ^ tag)), owner, most


def _set_table(docs: DataFrame, buckets: int, n: int, pct: int) -> DataFrame:
    """Written, per row: ``id, n_shingles, d1, d2`` (a digest of the set) and, if it may have a link, ``keys, shingles``."""

    def keys_of(batch: pa.RecordBatch):
        both = [p[:2] for p in _parts(*_shingles(batch.column("body"), n), pct)]
        return np.concatenate([k for k, _ in both]), np.concatenate([r for _, r in both]), None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            hashes, row, sizes = _shingles(batch.column("body"), n)
            first = np.r_[0, np.cumsum(sizes)]
            digests = [np.r_[_U(0), np.cumsum(mix(hashes ^ _U(salt)))] for salt in (1, 2)]
            wanted: list[list[np.ndarray]] = [[] for _ in sizes]
            for keys, owner, most in _parts(hashes, row, sizes, pct):
                shared = in_matches(codes(keys, buckets, False), owner, batch.column("matches"))
                total = np.bincount(owner, minlength=len(sizes))
                alone = total - np.bincount(owner[shared], minlength=len(sizes))
                order = np.lexsort((keys[shared], owner[shared]))
                keys, owner = keys[shared][order], owner[shared][order]
                cut = np.searchsorted(owner, np.arange(len(sizes) + 1))
                for i in np.flatnonzero((alone <= most) & (total > 0)):  # else more shingles differ than may
                    wanted[i].append(keys[cut[i]: min(cut[i + 1], cut[i] + most[i] + 1 - alone[i])])
            keys = [np.unique(np.concatenate(w)).view(np.int64) if w and sum(map(len, w)) else None for w in wanted]
            sets = [hashes[first[i]:first[i + 1]].view(np.int64) if k is not None else None for i, k in enumerate(keys)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes.astype(np.int64))]
                + [pa.array((d[first[1:]] - d[first[:-1]]).view(np.int64)) for d in digests]
                + [pa.array(keys, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int64()))],
                ["id", "n_shingles", "d1", "d2", "keys", "shingles"])

    found = materialize(matched_keys(docs, "id", "body", keys_of, buckets), "matches")
    free_shuffles(docs.sparkSession)  # all keys, before all texts are exchanged
    table = materialize(
        docs.join(found, docs["id"] == found["match_id"], "left").select("id", "body", "matches")
        .mapInArrow(rows, "id long, n_shingles long, d1 long, d2 long, keys array<long>, shingles array<long>"), "shingles")
    release(found)
    free_shuffles(docs.sparkSession)
    return table


def _linked(table: pa.Table, pct: int) -> pa.Table:
    """``src, dst, links`` of the sets in two blocks.

    Rows with a ``dst`` are links, enough of them to connect whatever is
    connected.  Rows without one tell how many documents ``src`` links with
    here, other than those with an equal set.

    Common shingles are counted along the lists of who has each shingle, for
    one set of the first block against all sets of the second at a time.
    Repeated rows of a set count once.
    """
    table = table.take(np.unique(table.column("id").to_numpy(), return_index=True)[1])
    ids, sizes = table.column("id").to_numpy(), table.column("n_shingles").to_numpy()
    block, (i, j) = table.column("block").to_numpy(), (table.column(c)[0].as_py() for c in ("i", "j"))
    copies, links = table.column("copies").to_numpy(), np.zeros(len(ids), np.int64)
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, shingle, times = np.unique(table.column("shingles").combine_chunks().flatten().to_numpy(),
                                  return_inverse=True, return_counts=True)
    common = times[shingle] > 1
    owner, shingle = owner[common], shingle[common]
    order = np.argsort(shingle, kind="stable")
    holders, first = owner[order], np.r_[0, np.cumsum(np.bincount(shingle, minlength=len(times)))]
    own = np.searchsorted(owner, np.arange(len(ids) + 1))
    group, found = np.arange(len(ids)), []
    for a in np.flatnonzero(block == i):
        mine = shingle[own[a]:own[a + 1]]
        starts, counts = first[mine], first[mine + 1] - first[mine]
        at = np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        shared = np.bincount(holders[at], minlength=len(ids))
        fits = (100 * shared >= pct * (sizes + sizes[a] - shared)) & (block == j)
        fits[a] = False
        links[a] += copies[fits].sum()
        if i != j:  # within one block, the other set has its own turn
            links[fits] += copies[a]
        for b in np.flatnonzero(fits & (group != group[a])):
            if group[b] != group[a]:
                group[group == group[b]] = group[a]
                found.append((ids[a], ids[b]))
    some = links > 0
    src, dst = zip(*found) if found else ((), ())
    return pa.table({"src": pa.array([*src, *ids[some]], pa.int64()), "dst": pa.array([*dst, *[None] * some.sum()], pa.int64()),
                     "links": pa.array([*[0] * len(src), *links[some]], pa.int64())})


def _links(sets: DataFrame, shingles: DataFrame, pct: int, block_shingles: int = 1_000_000) -> DataFrame:
    """``id, component, links``: the sets connected by links, and how many documents with other sets each links with.

    Sets that share a key, directly or in steps, form a candidate group.  A
    large group is cut into blocks of bounded size, and two blocks are compared
    in a task of their own.  Linked sets share a key, and with it the least set
    that has the key, so a set goes only to the blocks that know one of its
    least sets.  Those are far fewer than its keys.  Sets with the same least
    neighbour share a block where they fit, which keeps the blocks few: the
    rows that move grow with the sets and not with their square.  ``shingles`` has the sets' contents and
    is read only for this comparison.
    """
    keyed = materialize(sets.select("id", F.explode("keys").alias("key")), "keys")
    heads = materialize(keyed.groupBy("key").agg(F.min("id").alias("dst"), F.count("*").alias("n"))
                        .where("n > 1").select("key", "dst"), "heads")
    near = materialize(keyed.join(heads, "key").select(F.col("id").alias("src"), "dst").distinct(), "near")
    groups = materialize(connected_components(sets.select("id"), near), "groups")
    least = near.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("least"))
    placed = materialize(groups.join(sets.drop("keys"), "id").join(least, "id"), "grouped")
    count = lambda share: F.ceil(F.sum("n_shingles") / (block_shingles * share))
    blocks = materialize(placed.groupBy("component").agg(F.count("*").alias("n"), count(1).alias("blocks"))
                         .where("n > 1").select("component", "blocks"), "blocks")
    crowds = materialize(placed.groupBy("least").agg(count(0.25).alias("parts")), "crowds")
    block = F.pmod(F.xxhash64("least", F.pmod(F.xxhash64("id"), "parts")), "blocks")
    grouped, placed = placed, materialize(placed.join(blocks, "component").join(crowds, "least")
                                          .withColumn("block", block).drop("least", "parts"), "placed")
    held = near.join(placed.where("blocks > 1").select(F.col("id").alias("src"), "block"), "src")
    found_in = held.select("dst", F.col("block").alias("other")).distinct()
    visits = held.join(found_in, "dst").where("block != other").select(F.col("src").alias("id"), "other").distinct()
    visits = visits.unionByName(placed.select("id", F.col("block").alias("other")))
    columns = ["id", "n_shingles", "copies", "shingles"]
    visits = materialize(placed.join(visits, "id"), "visits")
    rows = (shingles.join(visits, ["id", "n_shingles", "d1", "d2"])
            .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
                    *columns))
    links = materialize(rows.groupBy("component", "i", "j").applyInArrow(
        lambda t: _linked(t, pct), "src long, dst long, links long"), "links")
    pairs, counts = links.where("dst is not null").select("src", "dst"), links.groupBy("src").agg(F.sum("links").alias("links"))
    labels = connected_components(sets.select("id"), pairs)
    labels = materialize(labels.join(counts, labels["id"] == counts["src"], "left")
                         .select("id", "component", F.coalesce("links", F.lit(0)).alias("links")), "components")
    release(keyed, heads, near, groups, grouped, blocks, crowds, placed, visits, links)
    return labels


def near_duplicates(docs: DataFrame, n: int = 5, pct: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, n_links`` for every row of ``docs``.

    A document's set holds its distinct shingles of ``n`` words, with A-Z
    lower-cased; with fewer words the whole sequence is the only one.  Two
    documents link when ``100 * common >= pct * union``; ``pct`` is
    80 to 100: below that, the sketches have too few parts to find all links.
    ``component_id`` is the lowest id reachable by links, and ``n_links`` the
    number of other documents that this one links with itself, where ids are
    unique.  A document without words has an empty set and links with nothing;
    a row without an id has no component and no number of links.
    """
    if not 80 <= pct <= 100:
        raise ValueError(f"pct must lie between 80 and 100, not at {pct}")
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("body"))
    table = _set_table(plain, bucket_count(docs, text), n, pct)
    digest = ["n_shingles", "d1", "d2"]
    able = table.where("keys is not null and id is not null")
    classes = materialize(able.groupBy(*digest).agg(F.min("id").alias("class"), F.count("*").alias("copies")), "classes")
    heads = classes.select(F.col("class").alias("id"), *digest, "copies")
    sets = materialize(able.select("id", *digest, "keys").join(heads, ["id", *digest]).dropDuplicates(["id"]), "sets")
    labels = _links(sets, able.select("id", *digest, "shingles"), pct)
    named = materialize(classes.join(labels, classes["class"] == labels["id"])
                        .select(*digest, "component", (F.col("links") + F.col("copies") - 1).alias("links")), "named")
    release(sets, classes)
    found = table.select("id", *digest).join(named, digest, "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).alias("n_links"))
    return carry_folder(found, table)


def keep_one_of_each(docs: DataFrame, n: int = 5, pct: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that link, directly or in steps, to one with a lower id.

    Of rows with the same id and the same text one stays.  Rows with the same
    id and different texts are not told apart: both stay, or neither.  Rows
    without an id all stay.
    """
    found = near_duplicates(docs, n, pct, id_col, text)
    copies = materialize(found.where("component_id < id").select(F.col("id").alias(id_col)), "copies")
    kept = docs.join(copies, id_col, "left_anti").select(*docs.columns)
    repeated = materialize(found.where("id is not null").groupBy("id").count().where("count > 1")
                           .select(F.col("id").alias(id_col)), "repeated")
    release(found)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col, text])
    return kept.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(once)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: the size of its shingle set and its group of near-duplicates."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
