"""Ranked search against a plain scoring of every document for every query."""

from __future__ import annotations

import math
import random
import re

from ticketlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_search(documents, items, top):
    held = [(doc_id, plain_terms(text)) for doc_id, text in documents]
    held = [(doc_id, found) for doc_id, found in held if found]
    count, total = len(held), sum(len(found) for _, found in held)
    df = {}
    for _, found in held:
        for term in set(found):
            df[term] = df.get(term, 0) + 1
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, found in held:
            m = 50 + 50 * len(found) * count // total
            score = 0
            for term in set(plain_terms(text)) & set(found):
                tf = found.count(term)
                w = math.floor(1000 * math.log((2 * count + 2) / (2 * df[term] + 1)))
                score += w * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if unknown else doc_id, -score)
                 for rank, (score, unknown, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=repr)


def searched(spark, documents, items, **options):
    docs = spark.createDataFrame([(i, t, 1, "extra") for i, t in documents], "doc_id long, text string, rank int, query string")
    wanted = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, score int")
    return sorted((tuple(r) for r in ranked_search.search(docs.repartition(5), wanted, **options).collect()), key=repr)


def test_search_matches_scoring_every_document(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Été", "字", "ÀB"]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), len(words) - 1)] for _ in range(n))
    documents = [(i, draw(rng.randrange(1, 60))) for i in range(900)]
    documents += [(2000 + i, documents[3][1]) for i in range(80)]                       # copies tie
    documents += [(None, documents[3][1]), (7, "W1,w1;W2"), (5000, None), (5001, ""), (5002, " .,- ")]
    items = [(i, draw(12)) for i in range(15)] + [(3, documents[3][1]), (3, "w1 w1 W1"), (90, None), (91, "absent"), (92, "été ÉTÉ àb")]
    want = plain_search(documents, items, 7)
    assert searched(spark, documents, items, top=7) == want
    assert searched(spark, documents, items, top=7, block_terms=20) == want


def test_accumulators_stop_without_losing_documents():
    postings = ranked_search.Postings(*map(ranked_search.np.array, ([0, 2, 6], [1, 3, 0, 1, 2, 3], [90, 80, 5, 6, 5, 1], [90, 6])))
    assert ranked_search.accumulate([0, 1], postings, 4, 2, 0).tolist() == [0, 96, 0, 81]
    assert ranked_search.accumulate([0, 1], postings, 4, 3, 0).tolist() == [5, 96, 5, 81]


def test_nothing_to_search(spark):
    assert searched(spark, [], [(1, "a")]) == []
    assert searched(spark, [(1, "a")], []) == []
    assert searched(spark, [(1, None)], [(1, "a")]) == []
