"""Quality filter: a linear-chain conditional random field labels lines as content or boilerplate.

Each line is described by a few measures (symbols, capitals, repeats, length).
Viterbi decoding finds the likeliest sequence of labels for the whole text, so
that a doubtful line follows its neighbours. A document stays when enough of
its words are in content lines. Plain counts that reject a text outright come
first.

The field starts from a prior and is fitted on a bounded sample of documents
with quality labels: all lines of good documents are content; lines of bad ones
get the labels that the current field finds likeliest, in turns with the fit.

Defined cases: null and empty texts have no words and fail the counts. Without
labels the prior decides. Repeated rows each get a row. Extra columns are
ignored.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.texts import map_slices, read_documents
from ticketlens.sources.tables import read_table

SYMBOLS = re.compile(r"[#*$%&|<>]")
WHITE = " \t\n\v\f\r"
LEAST_WORDS, REPEAT_PERCENT, WINDOW = 10, 20, 5
#: Repeated words of a line are counted within runs of this many words.
RUN_WORDS = 200
#: Least share of a text's words in content lines.
CONTENT_SHARE = 0.5
#: Most labelled documents that the field is fitted on, and most lines of one of them.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 3000, 100
#: Measures of a line, with the prior weight of each for "boilerplate" over "content".
MEASURES = {"always": -3.0, "symbols per word": 6.0, "share of words in capitals": 6.0,
            "share of repeated words": 5.0, "same as an earlier line": 2.0, "fewer than three words": 0.5}
#: Prior score for keeping the label of the line before.
PRIOR_STAY = 1.0


def share_repeated(tokens: list[bytes]) -> float:
    """Share of words that their run of ``RUN_WORDS`` words holds already, averaged over the line's runs.

    All runs of a long line have the same size (the last one ends with the
    line), so the share does not rise with the line's length.
    """
    last = len(tokens) - RUN_WORDS
    if last <= 0:
        return 1 - len(set(tokens)) / len(tokens)
    starts = [*range(0, last, RUN_WORDS), last]
    return 1 - sum(len(set(tokens[at:at + RUN_WORDS])) for at in starts) / (RUN_WORDS * len(starts))


def line_measures(lines: list[str]) -> tuple[np.ndarray, list[int], int, int]:
    """Measures and word count of every line with a word; symbols in all; lines equal to an earlier one."""
    rows, sizes, symbols, copies, seen = [], [], 0, 0, set()
    for line in lines:
        marks = len(SYMBOLS.findall(line))
        symbols += marks
        tokens = line.encode("utf-8", "surrogatepass").split()
        n = len(tokens)
        if not n:
            continue
        again = line in seen
        seen.add(line)
        copies += again
        sizes.append(n)
        rows.append((1.0, min(marks / n, 1.0), sum(map(bytes.isupper, tokens)) / n if n > 2 else 0.0,
                     share_repeated(tokens) if n > 5 else 0.0, float(again), float(n < 3)))
    return np.array(rows, np.float64).reshape(-1, len(MEASURES)), sizes, symbols, copies


def repeated_words(tokens: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that the text holds twice or more."""
    n = len(tokens) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, tokens), np.int64, len(tokens)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
        runs ^= runs >> np.uint64(29)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    edge = np.zeros(len(tokens) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edge, again, 1)
    np.add.at(edge, again + window, -1)
    return int((np.cumsum(edge[:-1]) > 0).sum())


class LineField:
    """Weights of the measures for boilerplate, and scores for each pair of neighbouring labels."""

    def __init__(self, weights: np.ndarray | None = None, pairs: np.ndarray | None = None):
        self.weights = np.array(list(MEASURES.values())) if weights is None else weights
        self.pairs = np.array([[PRIOR_STAY, 0.0], [0.0, PRIOR_STAY]]) if pairs is None else pairs

    def decode(self, rows: np.ndarray) -> list[int]:
        """The likeliest labels (1: boilerplate) by Viterbi decoding."""
        (cc, cb), (bc, bb) = self.pairs.tolist()
        content = boiler = 0.0
        back = []
        for score in (rows @ self.weights).tolist():
            from_c = content + cc >= boiler + bc, content + cb >= boiler + bb
            back.append(from_c)
            content, boiler = (max(content + cc, boiler + bc), max(content + cb, boiler + bb) + score)
        label, labels = int(boiler > content), []
        for from_c in reversed(back):
            labels.append(label)
            label = 0 if from_c[label] else 1
        return labels[::-1]

    def fit(self, texts: list[np.ndarray], labels: list[list[int]], steps: int = 60, hold: float = 0.02) -> None:
        """Climb the regularised log likelihood; ``hold`` ties the weights to where they start."""
        longest = max(map(len, texts))
        x = np.zeros((len(texts), longest, len(MEASURES)))
        y, real = np.zeros((len(texts), longest), int), np.zeros((len(texts), longest), bool)
        for i, (rows, marks) in enumerate(zip(texts, labels)):
            x[i, :len(rows)], y[i, :len(rows)], real[i, :len(rows)] = rows, marks, True
        seen = np.zeros((2, 2))
        both = real[:, 1:]
        np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
        start_w, start_p, total = self.weights.copy(), self.pairs.copy(), real.sum()
        for step in range(steps):
            score = np.stack([np.zeros(real.shape), x @ self.weights], -1)
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, longest):
                ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.pairs, 1)
            for t in range(longest - 2, -1, -1):
                on = np.logaddexp.reduce(self.pairs + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
                behind[:, t] = np.where(real[:, t + 1, None], on, 0)
            whole = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], 1)
            chance = np.exp(np.minimum(ahead + behind - whole[:, None, None], 0))[..., 1]
            pair = np.exp(np.minimum(ahead[:, :-1, :, None] + self.pairs
                                     + (score + behind)[:, 1:, None, :] - whole[:, None, None, None], 0))
            rise = 4.0 / (1 + step / 20)
            self.weights += rise * ((x * ((y - chance) * real)[..., None]).sum((0, 1)) / total
                                    - hold * (self.weights - start_w))
            self.pairs += rise * ((seen - (pair * both[..., None, None]).sum((0, 1))) / total
                                  - hold * (self.pairs - start_p))


def fit_line_field(documents: DataFrame, labels: DataFrame) -> LineField:
    """Fit on a bounded sample of documents with a quality label, drawn by a hash of the id."""
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = [r for q in (0, 1) for r in marked.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"))
            .limit(SAMPLE_DOCUMENTS // 2).collect()]
    field = LineField()
    if len({r.quality for r in rows}) < 2:
        return field
    bounded = documents.sparkSession.createDataFrame(rows, marked.schema)

    def measures(quality, texts):
        return {"quality": quality,
                "rows": [line_measures((t or "").split("\n"))[0][:SAMPLE_LINES].tolist() for t in texts]}

    found = map_slices(documents.select("doc_id", "text").join(F.broadcast(bounded), "doc_id").select("quality", "text"), measures,
                       "quality int, rows array<array<double>>").collect()
    found = sorted((r for r in found if r.rows), key=lambda r: (r.quality, r.rows))
    texts = [np.array(r.rows) for r in found]
    for _ in range(2):
        field.fit(texts, [_bad_lines(field, x) if r.quality == 0 else [0] * len(x) for r, x in zip(found, texts)])
    return field


def _bad_lines(field: LineField, rows: np.ndarray) -> list[int]:
    """Labels of a bad document's lines; at least its worst line is boilerplate."""
    labels = field.decode(rows)
    if not any(labels):
        labels[int((rows @ field.weights).argmax())] = 1
    return labels


def rate_document(text: str | None, field: LineField) -> dict:
    """Counts of a text and whether it stays."""
    text = text or ""
    rows, sizes, symbols, copies = line_measures(text.split("\n"))
    tokens = text.encode("utf-8", "surrogatepass").split()
    repeats = repeated_words(tokens)
    failed = len(tokens) < LEAST_WORDS or 100 * repeats > REPEAT_PERCENT * len(tokens)
    content = sum(n for n, label in zip(sizes, field.decode(rows)) if not label) / max(len(tokens), 1)
    return {"n_words": len(tokens), "word_chars": len(text) - sum(map(text.count, WHITE)), "n_symbols": symbols,
            "n_dup_lines": copies, "n_repeat_words": repeats, "content_share": content, "base_failed": failed,
            "kept": not failed and content >= CONTENT_SHARE}


def rate_documents(documents: DataFrame, field: LineField) -> DataFrame:
    """Counts, content share and verdict of every whole text."""
    def run(ids, texts):
        found = [rate_document(t, field) for t in texts]
        return {"doc_id": ids} | {k: [f[k] for f in found] for k in rate_document("", field)}

    return map_slices(documents.select("doc_id", "text"), run,
                      "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                      "n_repeat_words long, content_share double, base_failed boolean, kept boolean")


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate every document with a field fitted on the labelled ones."""
    documents = read_documents(spark, tables_dir)
    return rate_documents(documents, fit_line_field(documents, read_table(spark, tables_dir, "labels")))
