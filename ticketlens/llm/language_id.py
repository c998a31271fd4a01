"""Language identification with averaged subword embeddings and calibrated rejection.

The model learns from a bounded sample of the labelled documents of every
language, so that rare languages are learned too. A document's
score averages the n-gram scores of all its words. The confidence below which
a prediction is rejected comes from documents kept out of the fit: it is the
level that only ``REJECTED_SHARE`` of them fall short of.

Defined cases: a text that is null, empty or without letters has language
``und`` and score 0 and is rejected. Without any labelled document every text
is ``und``. Repeated rows each get a row. Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import subwords
from ticketlens.llm.texts import id_bucket, keep_rows, map_slices, read_documents, words
from ticketlens.sources.storage import materialize

UNKNOWN = "und"
#: Documents the model is fitted on, shared evenly among the languages, but at least so many of each (all, if
#: it has fewer).
SAMPLE_DOCUMENTS, LEAST_OF_LANGUAGE = 6000, 100
#: Most words of a document in a training bag.
BAG_WORDS = 24
BAGS_PER_DOCUMENT = 3
REJECTED_SHARE = 0.001
#: Documents whose id falls into this bucket of three are never learned from.
FOLDS, HELD_OUT = 3, 1


class LanguageModel:
    """A trained subword model, its temperature and the least confidence it accepts."""

    def __init__(self, model: subwords.SubwordModel, temperature: float = 1.0, least: float = 0.0):
        self.model, self.temperature, self.least = model, temperature, least

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether it is rejected."""
        p = self.probabilities(text) if self.model.classes else None
        if p is None:
            return UNKNOWN, 0.0, True
        best = int(p.argmax())
        return self.model.classes[best], float(p[best]), bool(p[best] < self.least)

    def probabilities(self, text: str | None) -> np.ndarray | None:
        """Class probabilities of a text; None without letters."""
        tokens = words(text)
        if not tokens:
            return None
        store = subwords.word_scores(self.model)
        rows = store.rows(tokens)
        grams = store.counts[rows].sum()
        if not grams:
            return None
        z = (store.sums[rows].sum(0, dtype=np.float64) / grams + self.model.offsets) / self.temperature
        p = np.exp(z - z.max())
        return p / p.sum()


def _training_bags(text: str) -> list[list[int]]:
    """Subword bags of a few evenly spaced runs of words."""
    found = []
    tokens = words(text)
    for start in np.linspace(0, max(0, len(tokens) - BAG_WORDS), BAGS_PER_DOCUMENT).astype(int):
        grams = [g for t in tokens[start:start + BAG_WORDS]
                 for w in subwords.token_words(t) for g in subwords.word_grams(w)]
        if grams:
            found.append(grams)
    return found


def draw_per_language(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``draw, lang, text`` of about equally many documents of every language, drawn by a hash of the row.

    A language gives about ``sample`` over the number of languages, at least
    ``LEAST_OF_LANGUAGE``, and all its documents if it has no more than that.
    """
    marked = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    sizes = materialize(marked.groupBy("lang").agg(F.count(F.lit(1)).alias("size")))
    each = max(LEAST_OF_LANGUAGE, sample // max(1, sizes.count()))
    draw = F.xxhash64("doc_id", "text")
    # Each row is drawn with the same chance within its language, so no language has to be put in order.
    return (marked.join(F.broadcast(sizes), "lang")
            .where(F.pmod(draw, F.lit(1 << 52)) / float(1 << 52) * F.col("size") < each)
            .select(draw.alias("draw"), "lang", "text"))


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on a sample of rows of ``(doc_id, text, lang)`` that holds every language."""
    bags_of = map_slices(
        draw_per_language(labelled, sample),
        lambda draw, lang, text: {"draw": draw, "lang": lang, "bags": [_training_bags(t) for t in text]},
        "draw long, lang string, bags array<array<int>>")
    # Copies of a row are drawn together and count once.
    rows = sorted(bags_of.dropDuplicates(["draw", "lang"]).collect(), key=lambda r: (r.draw, r.lang))
    classes = sorted({r.lang for r in rows})
    number = {c: i for i, c in enumerate(classes)}
    # One document in five of each language is kept out of the fit, never its first.
    fitted, held, met = [], [], Counter()
    for r in rows:
        met[r.lang] += 1
        (fitted if met[r.lang] % 5 else held).append(r)
    pairs = [(bag, number[r.lang]) for r in fitted for bag in r.bags]
    targets = np.eye(len(classes), dtype=np.float32)[[y for _, y in pairs]] if pairs else np.zeros((0, len(classes)))
    share = targets.sum(0)
    weights = (targets @ (len(pairs) / (len(classes) * np.maximum(share, 1)))) if pairs else np.zeros(0)
    model = subwords.fit([b for b, _ in pairs], targets, np.minimum(weights, 10), classes)
    return _calibrated(model, [([g for b in r.bags for g in b], number[r.lang]) for r in held if r.bags])


def _calibrated(model: subwords.SubwordModel, held: list[tuple[list[int], int]]) -> LanguageModel:
    """Pick the temperature of least log loss and the rejection level on documents kept out of the fit."""
    if len(held) < 20:
        return LanguageModel(model)
    z = np.array([model.gram_scores[g].mean(0) + model.offsets for g, _ in held], np.float64)
    y = np.array([c for _, c in held])

    def spread(t: float) -> np.ndarray:
        p = np.exp((z - z.max(1, keepdims=True)) / t)
        return p / p.sum(1, keepdims=True)

    loss = {t: -np.log(spread(t)[np.arange(len(y)), y] + 1e-12).mean() for t in np.geomspace(0.25, 4, 17)}
    best = min(loss, key=loss.get)
    return LanguageModel(model, best, float(np.quantile(spread(best).max(1), REJECTED_SHARE)) * 0.9)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every document, from its whole text."""
    def score(ids, texts):
        found = [model.predict(t) for t in texts]
        return {"doc_id": ids, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
                "rejected": [f[2] for f in found]}

    return map_slices(documents.select("doc_id", "text"), score,
                      "doc_id long, lang_pred string, score double, rejected boolean")


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with its fold."""
    documents = read_documents(spark, tables_dir)
    model = fit_language_model(documents.where(id_bucket("doc_id", FOLDS) != HELD_OUT))
    return predict_languages(documents, model).select(
        "doc_id", (id_bucket("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is not rejected, with all their columns."""
    return keep_rows(documents, lambda texts: [not model.predict(t)[2] for t in texts])
