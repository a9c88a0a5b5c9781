"""Ranked lexical search over a length-stratified inverted index.

A document's score depends on its length only through a whole number, its
normaliser m. Documents with equal m form a stratum, in which the impact of a
term depends on its frequency tf alone and is worked out once per tf. The index
is kept in segments, one for each stretch of documents that a task read, so
building it shuffles nothing. A segment lists each term's postings by stratum
and, within one, by falling tf, so that the first posting of a stratum bounds
the rest. A search visits strata from the highest bound down and stops where no
stratum left can reach its best documents so far.

With N documents that have a term, L terms in all of them, n terms in a document
and df documents with a term, every score is exact: the sum of
w * ((10**9 * tf) div (1000 * tf + 20 * m)) over the query's distinct terms, where
w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and m = 50 + (50 * n * N) div L.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A-Z become lower case; every other ASCII character that is no letter or digit separates terms.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
SEGMENT_BYTES = 1 << 24
QUERIES_AT_ONCE = 500
# A segment's doc_ids stand in ``doc`` under the empty term; elsewhere ``doc`` holds places in that list.
POSTINGS = "segment long, term string, m array<long>, tf array<int>, doc array<long>"
FOUND = "item long, doc_id long, score long"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of the text and code of the term, for every term in order, and the terms by code."""
    size = len(texts)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + size + 1]
    folded = FOLD[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
    plain = pa.LargeStringArray.from_buffers(size, pa.py_buffer(ends - ends[0]), pa.py_buffer(folded))
    words = pc.ascii_split_whitespace(plain)
    coded = words.flatten().dictionary_encode()
    text = np.repeat(np.arange(size), np.diff(words.offsets.to_numpy()))
    code = coded.indices.to_numpy()
    kept = code != pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()
    return text[kept], code[kept], coded.dictionary


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """doc_ids and texts, in stretches of about SEGMENT_BYTES of text; a longer text is at most added to one."""
    ids, texts, held = [], [], 0
    for batch in batches:
        text = batch.column(1).cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(text).to_numpy())
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SEGMENT_BYTES - held)))
            ids.append(batch.column(0)[at:to].to_numpy())
            texts.append(text[at:to])
            held += int(ends[to - 1] - before)
            at = to
            if held >= SEGMENT_BYTES:
                yield np.concatenate(ids), pa.concat_arrays(texts)
                ids, texts, held = [], [], 0
    if ids:
        yield np.concatenate(ids), pa.concat_arrays(texts)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _segments(batches):
        n = np.bincount(_terms(texts)[0], minlength=len(texts))
        yield pa.RecordBatch.from_pydict({"docs": [int((n > 0).sum())], "terms": [int(n.sum())]})


def _postings(n_docs: int, n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 24
        for number, (ids, texts) in enumerate(_segments(batches)):
            text, code, words = _terms(texts)
            n = np.bincount(text, minlength=len(texts))
            m = 50 + (50 * n_docs * n) // n_terms
            pair, tf = np.unique(code.astype(np.int64) * len(texts) + text, return_counts=True)
            code, text = np.divmod(pair, len(texts))
            order = np.lexsort((-tf, m[text], code))
            code, text, tf = code[order], text[order], tf[order]
            starts = np.flatnonzero(np.diff(code, prepend=-1))
            cuts = np.concatenate((starts, [len(code)])).astype(np.int32)
            some = [words.take(pa.array(code[starts])).cast(pa.string())]
            some += [pa.ListArray.from_arrays(cuts, pa.array(v)) for v in (m[text], tf.astype(np.int32), text)]
            own = [pa.array([""]), pa.array([[]], pa.list_(pa.int64())), pa.array([[]], pa.list_(pa.int32())), pa.array([ids], pa.list_(pa.int64()))]
            for part in (own, some):
                segment = pa.array(np.full(len(part[0]), task + number))
                yield pa.RecordBatch.from_arrays([segment, *part], ["segment", "term", "m", "tf", "doc"])

    return run


def write_index(docs: DataFrame, path: str) -> None:
    """Index every whole text of ``docs`` (doc_id, text) at ``path``, a folder that does not exist yet.

    A NULL or empty text has no terms and is never found. Rows without a doc_id
    are left out, as no result could name them; rows that share one are
    documents of their own.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    totals = texts.mapInArrow(_totals, "docs long, terms long").agg(
        F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum("terms"), F.lit(0)).alias("terms")
    )
    totals.write.parquet(f"{path}/totals")
    n_docs, n_terms = docs.sparkSession.read.parquet(f"{path}/totals").first()
    texts.mapInArrow(_postings(n_docs, max(n_terms, 1)), POSTINGS).write.parquet(f"{path}/postings")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, code, words = _terms(batch.column(1).cast(pa.large_string()).fill_null(""))
        terms = words.take(pa.array(code)).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), terms], ["item", "term"])


def _best(items: dict[int, dict[str, int]], top: int):
    """The ``top`` documents of one segment for each item, given as its terms' weights."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        terms = rows["term"].to_pylist()
        ids = rows["doc"][terms.index("")].values.to_numpy()
        m, tf, doc = (pc.list_flatten(rows[c].filter(pc.not_equal(rows["term"], ""))).to_numpy() for c in ("m", "tf", "doc"))
        sizes = [len(x) for x in rows["tf"]]
        ends = np.cumsum(sizes)
        place = {t: (e - s, e) for t, s, e in zip(terms, sizes, ends) if t}
        # A run is what one term has in one stratum; its first posting has the highest tf.
        new = np.diff(m, prepend=-1) != 0
        new[[a for a, _ in place.values()]] = True
        first = np.flatnonzero(new)
        length = np.diff(first, append=len(m))
        strata, stratum = np.unique(m[first], return_inverse=True)
        kinds, kind = np.unique(m * (1 << 31) + tf, return_inverse=True)
        of_m, of_tf = np.divmod(kinds, 1 << 31)
        impact = ((10**9 * of_tf) // (1000 * of_tf + 20 * of_m))[kind]
        runs = {t: np.searchsorted(first, span) for t, span in place.items()}
        found = []
        for item, weights in items.items():
            here = [(runs[t], w) for t, w in weights.items() if t in runs and w > 0]
            if not here:
                continue
            run_of = np.concatenate([np.arange(a, b) for (a, b), _ in here])
            weight = np.repeat([w for _, w in here], [b - a for (a, b), _ in here])
            bound = np.zeros(len(strata), np.int64)
            np.add.at(bound, stratum[run_of], weight * impact[first[run_of]])
            visits = np.argsort(-bound, kind="stable")
            rank = np.empty(len(strata), np.int64)
            rank[visits] = np.arange(len(strata))
            order = np.argsort(rank[stratum[run_of]], kind="stable")
            run_of, weight = run_of[order], weight[order]
            at_rank = rank[stratum[run_of]]
            score = np.zeros(len(ids), np.int64)
            least, at, wide = 1, 0, 8
            while at < len(strata) and bound[visits[at]] >= least:
                some = slice(*np.searchsorted(at_rank, (at, at + wide)))
                many = length[run_of[some]]
                posting = np.repeat(first[run_of[some]] - np.cumsum(many) + many, many) + np.arange(many.sum())
                np.add.at(score, doc[posting], np.repeat(weight[some], many) * impact[posting])
                if top < len(score):
                    least = max(1, int(np.partition(score, -top)[-top]))
                at, wide = at + wide, 2 * wide
            good = np.flatnonzero(score >= least)
            good = good[np.lexsort((ids[good], -score[good]))[:top]]
            found.append((np.full(len(good), item), ids[good], score[good]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    return run


def search(spark: SparkSession, path: str, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` highest-scoring documents of the index at ``path`` for each query: (item_id, rank, doc_id, score).

    ``queries`` has item_id and text; rows that share an item_id are one query,
    rows without one are left out. Equal scores go by ascending doc_id. Only
    documents with a score above zero are found, so a query without a known
    term has no row. Queries are searched in blocks of QUERIES_AT_ONCE, whose
    terms the job that submits them holds; each block reads its own postings.
    """
    postings = spark.read.schema(POSTINGS).parquet(f"{path}/postings")
    n_docs = spark.read.parquet(f"{path}/totals").first()["docs"]
    asked = queries.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    asked = asked.mapInArrow(_query_terms, "item long, term string").distinct().checkpoint()
    numbers = asked.select("item").distinct().orderBy("item")
    blocks = [r["item"] for i, r in enumerate(numbers.toLocalIterator()) if i % QUERIES_AT_ONCE == 0]
    found = spark.createDataFrame([], FOUND)
    for low, high in zip(blocks, [*blocks[1:], None]):
        block = asked.where(F.col("item") >= low)
        block = block if high is None else block.where(F.col("item") < high)
        terms = block.select("term").distinct()
        known = postings.join(terms, "term", "left_semi").groupBy("term").agg(F.sum(F.size("tf")).alias("df"))
        items: dict[int, dict[str, int]] = {}
        for item, term, df in block.join(known, "term").select("item", "term", "df").toLocalIterator():
            items.setdefault(item, {})[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        wanted = postings.join(terms.unionByName(spark.createDataFrame([("",)], "term string")), "term", "left_semi")
        found = found.unionByName(wanted.groupBy("segment").applyInArrow(_best(items, top), FOUND))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")
