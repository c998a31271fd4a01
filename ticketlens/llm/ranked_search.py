"""Ranked lexical search: the best documents for every query text, one term at a time.

The documents are read once for their query terms (a document's other terms
only count towards its length), which also gives the number of documents that
hold each term. Tasks then score their own documents for every query. A query's
terms are taken from the rarest on, and each adds its gain to the accumulators
of the documents that hold it. Once the terms that are left can't lift a new
document to the score of the ``top``-th best one so far, no accumulator is
added any more; those that exist are still brought to their exact scores. A
task keeps ``top`` documents a query, and the best of these are the result.

Scores are whole numbers, so they don't depend on how documents are divided.
Queries come in blocks of bounded size, with one pass over the documents each.

Defined cases: null and empty texts have no terms; such documents are not
counted and such queries find nothing. Queries that repeat an id are answered
one by one. Documents that repeat an id are documents of their own, and a null
id comes after all others of its score. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.texts import map_slices, read_documents
from ticketlens.sources.storage import materialize
from ticketlens.sources.tables import read_table

#: Documents returned for a query.
TOP = 50
#: Terms of all queries that are answered in one pass over the documents.
BLOCK_TERMS = 200_000
#: What the bytes of a text stand for: ASCII letters and digits and all of other scripts belong
#: to terms, everything else separates them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = "query int, item_id long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8, with ASCII letters in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split() if text else []


def query_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[list[tuple]]:
    """Queries as ``(item_id, distinct terms)``, in lists with about ``block_terms`` terms at most."""
    block, held = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        wanted = set(terms(text))
        if block and held + len(wanted) > block_terms:
            yield block
            block, held = [], 0
        block.append((item_id, wanted))
        held += len(wanted)
    if block:
        yield block


def find_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, counts`` of every document with a term: its length and its query terms."""
    size = max(len(numbers), 1)

    def run(ids, texts):
        found = [terms(text) for text in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((n for tokens in found for n in map(numbers.get, tokens, repeat(-1))), np.int64, lengths.sum())
        rows = np.repeat(np.arange(len(found)), lengths)
        held, counts = np.unique((rows * size + flat)[flat >= 0], return_counts=True)
        cuts = np.searchsorted(held, np.arange(1, len(found)) * size)
        return {"doc_id": ids, "length": lengths,
                "terms": np.split((held % size).astype(np.int32), cuts), "counts": np.split(counts, cuts)}

    return map_slices(documents.select("doc_id", "text"), run,
                      "doc_id long, length long, terms array<int>, counts array<long>").where("length > 0")


class Postings(NamedTuple):
    """The documents of a batch that hold each term (ascending), their gains, and the greatest gain."""

    starts: np.ndarray
    rows: np.ndarray
    gains: np.ndarray
    most: np.ndarray

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.rows[part], self.gains[part]


def batch_postings(batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int) -> Postings:
    """Each document's exact gain from each of its terms, sorted by term."""
    lengths, found, counts = (batch.column(name) for name in ("length", "terms", "counts"))
    rows = np.repeat(np.arange(batch.num_rows), np.diff(found.offsets.to_numpy()))
    held, tf = found.flatten().to_numpy(), counts.flatten().to_numpy()
    norm = 50 + 50 * lengths.to_numpy() * documents // total
    gains = weights[held] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[rows]))
    order = np.argsort(held, kind="stable")
    starts = np.searchsorted(held[order], np.arange(len(weights) + 1))
    most = np.zeros(len(weights), np.int64)
    np.maximum.at(most, held, gains)
    return Postings(starts, rows[order], gains[order], most)


def accumulate(wanted: list[int], postings: Postings, size: int, top: int, least: int) -> np.ndarray:
    """The scores of a batch's documents for one query whose terms come rarest first.

    Documents that can't reach the ``top`` best, or the score ``least``, may be left at 0 or below their score.
    """
    scores = np.zeros(size, np.int64)
    left = np.cumsum(postings.most[wanted][::-1])[::-1]
    survivors = None
    for term, bound in zip(wanted, left):
        rows, gains = postings.of(term)
        if survivors is None:
            kth = np.partition(scores, size - top)[size - top] if size >= top else 0
            if max(kth, least) > bound:
                survivors = np.flatnonzero(scores)
        if survivors is None:
            scores[rows] += gains
        elif len(rows):
            at = np.minimum(np.searchsorted(rows, survivors), len(rows) - 1)
            hit = rows[at] == survivors
            scores[survivors[hit]] += gains[at[hit]]
    return scores


def _best(scores, ids, unknown, top: int) -> tuple:
    """The first ``top`` by score, then by id, ids that are unknown last."""
    if len(scores) > top:
        near = scores >= np.partition(scores, len(scores) - top)[len(scores) - top]
        scores, ids, unknown = scores[near], ids[near], unknown[near]
    order = np.lexsort((ids, unknown, -scores))[:top]
    return scores[order], ids[order], unknown[order]


def search_block(documents: DataFrame, block: list[tuple], top: int = TOP) -> DataFrame:
    """``query, item_id, doc_id, score``: the ``top`` documents of each query in every task's share."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(wanted for _, wanted in block))))}
    found = materialize(find_terms(documents, numbers))
    count, total = found.agg(F.count("length"), F.sum("length")).first()
    held = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(numbers))], np.int64)
    queries = [sorted((n for n in map(numbers.get, wanted) if n in held), key=lambda n: (held[n], n))
               for _, wanted in block]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = {q: (nothing, nothing, nothing.astype(bool)) for q, wanted in enumerate(queries) if wanted}
        for batch in batches:
            if not batch.num_rows:
                continue
            postings = batch_postings(batch, weights, count, total)
            column = batch.column("doc_id")
            ids, unknown = column.fill_null(0).to_numpy(), column.is_null().to_numpy(zero_copy_only=False)
            for q, kept in best.items():
                least = kept[0][-1] if len(kept[0]) == top else 0
                scores = accumulate(queries[q], postings, batch.num_rows, top, least)
                new = np.flatnonzero(scores >= max(least, 1))
                best[q] = _best(*(np.concatenate(pair) for pair in zip(kept, (scores[new], ids[new], unknown[new]))), top)
        for q, (scores, ids, unknown) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), q, np.int32)), pa.array([block[q][0]] * len(ids), pa.int64()),
                 pa.array(ids, mask=unknown), pa.array(scores)], names=["query", "item_id", "doc_id", "score"])

    return found.mapInArrow(run, FOUND)


def search(documents: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores for every item."""
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = [materialize(search_block(documents, block, top).withColumn("rank", F.row_number().over(place))
                          .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
              for block in query_blocks(items, block_terms)]
    if not ranked:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, ranked)


def search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for every benchmark item."""
    return search(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
