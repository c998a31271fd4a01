"""Line dedup against a plain version, and additions and deletions against indexes made anew."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from ticketlens.llm import cuckoo, line_dedup

SPACE = " \t\n\v\f\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain_dedup(documents):
    holders = defaultdict(list)
    for doc_id, text in documents:
        for key in {key_of(line) for line in (text or "").split("\n")}:
            holders[key].append(-1 if doc_id is None else doc_id)
    rows = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not (
            len(key_of(line)) >= 20 and len(holders[key_of(line)]) >= 3
            and max(holders[key_of(line)]) != (-1 if doc_id is None else doc_id))]
        rows.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(rows, key=repr)


def frame(spark, documents):
    return spark.createDataFrame([(i, t, 1, b"x") for i, t in documents], "doc_id long, text string, n_lines int, key binary")


def deduped(documents, index):
    return sorted((tuple(r) for r in line_dedup.drop_repeated_lines(documents, index).collect()), key=repr)


def made_up(seed, ids):
    rng = random.Random(seed)
    lines = [f"line {i} with some more words" for i in range(60)] + ["short", "", "Ünïcödé 字字字字字字字字字字字字字", "exactly twenty chars", "only nineteen chars"]
    ends = ["", " ", "\t", "\r", "\x0b", " "]
    change = lambda line: rng.choice(ends) + (line.upper() if rng.random() < 0.2 else line) + rng.choice(ends)
    return [(i, "\n".join(["A line that every document has"] + [change(rng.choice(lines)) for _ in range(rng.randrange(0, 9))])) for i in ids]


ODD = [(900, None), (901, ""), (902, "\n"), (903, "line 1 with some more words\n" * 3), (903, "line 1 with some more words"),
       (None, "line 1 with some more words\nx"), (None, None)]


def test_dedup_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SPREAD", 3)
    documents = made_up(1, range(200)) + ODD
    df = frame(spark, documents)
    assert deduped(df, line_dedup.new_index(df)) == plain_dedup(documents)
    assert deduped(df, line_dedup.new_index(df, shard_keys=7)) == plain_dedup(documents)


def test_additions_and_deletions_leave_the_index_of_what_is_there(spark):
    first, second = made_up(2, range(0, 80)), made_up(3, range(40, 140)) + ODD
    gone = spark.createDataFrame([(i,) for i in (*range(60, 140), 903, None, 77777)], "doc_id long")
    index = line_dedup.new_index(frame(spark, first), shard_keys=20)
    index = line_dedup.add_documents(index, frame(spark, second))
    assert deduped(frame(spark, first + second), index) == plain_dedup(first + second)
    index = line_dedup.delete_documents(index, gone)
    left = [d for d in first + second if d[0] is not None and d[0] not in range(60, 140) and d[0] != 903]
    assert deduped(frame(spark, left), index) == plain_dedup(left)
    anew = line_dedup.new_index(frame(spark, left))
    assert sorted(map(tuple, index.counts.collect())) == sorted(map(tuple, anew.counts.collect()))
    index = line_dedup.delete_documents(index, frame(spark, left))
    assert index.counts.count() == index.lines.count() == 0
    assert not any(np.frombuffer(r.filter, np.uint16).any() for r in index.filters.collect())


def test_no_documents(spark):
    empty = frame(spark, [])
    index = line_dedup.new_index(empty)
    assert deduped(empty, index) == []
    assert deduped(frame(spark, ODD), line_dedup.add_documents(index, frame(spark, ODD))) == plain_dedup(ODD)


def test_filters_hold_what_was_put_in_until_it_is_removed():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**63, (60_000, 2)).astype(np.uint64)
    filled = cuckoo.new_filter(len(keys))
    assert cuckoo.insert(filled, keys[:30_000]) and cuckoo.insert(filled, keys[30_000:])
    assert cuckoo.holds(filled, keys).all()
    assert cuckoo.holds(filled, rng.integers(0, 2**63, (60_000, 2)).astype(np.uint64)).mean() < 0.001
    cuckoo.remove(filled, keys[:45_000])
    assert cuckoo.holds(filled, keys[45_000:]).all() and cuckoo.holds(filled, keys[:45_000]).mean() < 0.001
    cuckoo.remove(filled, keys[45_000:])
    assert not filled.any()
    assert not cuckoo.insert(cuckoo.new_filter(10), keys[:100])
