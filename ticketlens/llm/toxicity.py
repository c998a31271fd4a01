"""Toxicity scores from subword embeddings, so that unseen spellings count by their n-grams.

The subwords of a word are averaged and a linear softmax tells whether the
word speaks for a toxic document; embeddings and softmax are trained together
on how often each word occurs in toxic and in clean documents. A document is
judged by its strongest words, since a few insults make a long text toxic: a
small logistic layer over the strongest word scores and the text's length is
calibrated on documents kept out of the first fit.

Defined cases: null and empty texts and texts without letters get the score of
a text without any evidence. Without labels of both kinds every score is the
share of toxic labels (0 when there are none). Repeated rows each get a row;
of repeated labels for one document the highest counts. Extra columns are
ignored.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import subwords
from ticketlens.llm.texts import id_bucket, keep_rows, map_slices, read_documents, words
from ticketlens.sources.tables import read_table

#: Most labelled documents of each kind that are learned from, and most distinct words of them.
SAMPLE_TOXIC, SAMPLE_CLEAN, SAMPLE_WORDS = 6000, 12000, 100_000
#: Of the sampled documents, one in this many calibrates the document score.
CALIBRATION_PART = 4
#: How many of a text's strongest distinct words are weighed.
STRONGEST = 3
#: Documents whose id falls into this bucket of five are never learned from.
FOLDS, HELD_OUT = 5, 0


class ToxicityModel:
    """A subword model over (clean, toxic) and the logistic layer over a text's strongest words."""

    def __init__(self, model: subwords.SubwordModel | None, layer: np.ndarray):
        self.model, self.layer = model, layer

    def evidence(self, text: str | None) -> np.ndarray:
        """The strongest word scores, highest first, the logarithm of the word count, and 1."""
        tokens = list(set(words(text)))
        found = np.zeros(STRONGEST + 2)
        found[-1] = 1
        if tokens and self.model is not None:
            store = subwords.word_scores(self.model)
            rows = store.rows(tokens)
            sums, counts = store.sums[rows], store.counts[rows]
            z = (sums[:, 1] - sums[:, 0]) / np.maximum(counts, 1)
            z = np.where(counts > 0, z + self.model.offsets[1] - self.model.offsets[0], 0)
            top = np.sort(np.partition(z, -STRONGEST)[-STRONGEST:] if len(z) > STRONGEST else z)[::-1]
            found[:len(top)] = np.maximum(top, 0)
            found[-2] = np.log1p(len(tokens))
        return found

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.evidence(text) @ self.layer, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) + ridge * w)
    return w


def _word_counts(toxic: list[int], text: list[str | None]) -> dict:
    """In how many toxic and clean documents of a slice each word occurs."""
    counts = {0: Counter(), 1: Counter()}
    for label, t in zip(toxic, text):
        counts[label].update({w for token in set(words(t)) for w in subwords.token_words(token)})
    found = list(counts[0].keys() | counts[1].keys())
    return {"word": found, "clean": [counts[0][w] for w in found], "toxic": [counts[1][w] for w in found]}


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents, drawn by a hash of the id."""
    drawn = (labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .withColumn("_draw", F.xxhash64("doc_id")))
    # At most SAMPLE_TOXIC + SAMPLE_CLEAN ids: a bounded table, small enough to broadcast.
    sample = (drawn.where("toxic = 1").orderBy("_draw").limit(SAMPLE_TOXIC)
              .unionByName(drawn.where("toxic = 0").orderBy("_draw").limit(SAMPLE_CLEAN)))
    rows = sample.collect()
    kinds = {r.toxic for r in rows}
    if len(kinds) < 2:
        share = min(max(float(1 in kinds), 1e-9), 1 - 1e-9)
        layer = np.zeros(STRONGEST + 2)
        layer[-1] = np.log(share / (1 - share))
        return ToxicityModel(None, layer)
    bounded = documents.sparkSession.createDataFrame(rows, sample.schema)
    texts = documents.select("doc_id", "text").join(F.broadcast(bounded), "doc_id").select(
        "toxic", "text", (F.pmod("_draw", F.lit(CALIBRATION_PART)) == 0).alias("held"))
    counted = (map_slices(texts.where("not held").select("toxic", "text"), _word_counts,
                          "word string, clean long, toxic long")
               .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .orderBy((F.col("clean") + F.col("toxic")).desc(), F.xxhash64("word"), "word")
               .limit(SAMPLE_WORDS).collect())
    seen = np.array([(r.clean, r.toxic) for r in counted], np.float64).reshape(-1, 2)
    per_kind = np.array([sum(r.toxic == k for r in rows) for k in (0, 1)], np.float64)
    rates = seen / per_kind * per_kind.min()
    targets = (rates + 0.05) / (rates + 0.05).sum(1, keepdims=True)
    bags = [subwords.word_grams(r.word) for r in counted]
    model = ToxicityModel(subwords.fit(bags, targets.astype(np.float32), np.sqrt(seen.sum(1)), [0, 1]), np.zeros(STRONGEST + 2))

    def evidence(toxic, text):
        return {"toxic": toxic, "found": [model.evidence(t).tolist() for t in text]}

    held = map_slices(texts.where("held").select("toxic", "text"), evidence,
                      "toxic int, found array<double>").collect()
    held.sort()
    if len({r.toxic for r in held}) < 2:
        model.layer = np.array([1.0] + [0.0] * STRONGEST + [-1.5])
        return model
    model.layer = _logistic(np.array([r.found for r in held]), np.array([r.toxic for r in held]))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every document, from its whole text."""
    def score(ids, texts):
        scores = [model.score(t) for t in texts]
        return {"doc_id": ids, "score": scores, "predicted": [int(s >= 0.5) for s in scores]}

    return map_slices(documents.select("doc_id", "text"), score, "doc_id long, score double, predicted int")


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with its fold."""
    documents, labels = read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    model = fit_toxicity_model(documents, labels.where(id_bucket("doc_id", FOLDS) != HELD_OUT))
    return score_toxicity(documents, model).select(
        "doc_id", (id_bucket("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", "predicted")


def keep_clean(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return keep_rows(documents, lambda texts: [model.score(t) < 0.5 for t in texts])
