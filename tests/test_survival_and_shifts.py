"""Survival curves, volume shifts and column types against plain-Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from test_exports import parse_ts

from ticketlens import jobs
from ticketlens.operators import shifts, survival
from ticketlens.sources import exports
from ticketlens.sources.tables import read_export_files, read_tickets


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_survival_matches_a_plain_estimate(spark, tables):
    now = dt.datetime(2025, 10, 1)
    lasted = defaultdict(list)
    for r in jobs.ticket_dedup(spark, tables).select("application", "created", "resolved").collect():
        if r.created is not None:
            ended = r.resolved is not None and r.resolved <= now
            hours = ((r.resolved if ended else now) - r.created) / dt.timedelta(hours=1)
            if hours > 0:
                lasted[r.application].append((hours, ended))
    want = {}
    for app, found in lasted.items():
        ends, left, share, curve = Counter(h for h, ended in found if ended), sorted(h for h, _ in found), 1.0, []
        for h in sorted(ends):
            share *= 1 - ends[h] / (len(left) - np.searchsorted(left, h))
            curve.append((h, share))
        after = lambda t: min((s for h, s in curve if h <= t), default=1.0)
        want[app] = (len(found), sum(ends.values()), next((h for h, s in curve if s <= 0.5 + 1e-9), None), *map(after, (24, 72, 720)))
    got = {r.application: tuple(r)[1:] for r in jobs.resolution_survival(spark, tables).collect()}
    assert set(got) == set(want)
    for app, row in want.items():
        assert got[app] == pytest.approx(row), app


def test_curves_take_time_in_proportion_to_the_durations(spark):
    counts = spark.range(1, 50).selectExpr("'Shop' as application", "id as lasted", "1L as issues", "id % 2 as ended")
    plan = survival.survival_curves(counts)._jdf.queryExecution().toString()
    # Frames up to the last row are added up anew for each row.
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_best_runs_match_all_splits():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 9):
        for _ in range(12):
            totals = rng.integers(50, 400, size)
            share = np.where(np.arange(size) < rng.integers(0, size + 1), 0.3, rng.choice([0.02, 0.3, 0.25]))
            counts = rng.binomial(totals, share) * (rng.random() < 0.9)
            value = lambda y, e: y * math.log(y / e) if y else 0.0
            splits = []
            for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, size), k) for k in range(size)):
                runs = list(zip((0, *cuts), (*cuts, size)))
                splits.append((sum(value(counts[a:b].sum(), totals[a:b].sum()) for a, b in runs) - 10 * len(cuts), runs))
            best = max(v for v, _ in splits)
            assert shifts.best_runs(counts, totals) == min((r for v, r in splits if v > best - 1e-6), key=lambda r: (len(r), r))


def test_shifts_cover_all_months_and_find_planted_ones(spark, tables):
    t = read_tickets(spark, tables)
    rows = [(r.created.strftime("%Y-%m"), r.application, r.issue_type)
            for r in t.select("created", "application", "issue_type").collect() if r.created is not None]
    months = sorted({r[0] for r in rows})
    runs = defaultdict(list)
    for r in sorted(jobs.volume_shifts(spark, tables).collect(), key=lambda r: r.first_period):
        runs[r.dimension, r.value].append(r)
    assert set(runs) == {("application", r[1]) for r in rows if r[1] is not None} | {("issue_type", r[2]) for r in rows if r[2] is not None}
    total = Counter(r[0] for r in rows)
    held = Counter((d, r[i], r[0]) for r in rows for i, d in ((1, "application"), (2, "issue_type")))
    for (dimension, value), found in runs.items():
        assert [m for r in found for m in months if r.first_period <= m <= r.last_period] == months
        for r in found:
            inside = [m for m in months if r.first_period <= m <= r.last_period]
            assert r.ticket_count == sum(held[dimension, value, m] for m in inside)
            assert r.share == pytest.approx(r.ticket_count / sum(total[m] for m in inside))
    # Made-up tickets: "new" doubles its share from July on, "old" keeps its own.
    planted = [(dt.datetime(2024, m, 1), app) for m in range(1, 13)
               for app, n in (("new", 40 if m < 7 else 130), ("old", 300), ("other", 160 if m < 7 else 70)) for _ in range(n)]
    df = spark.createDataFrame(planted, "created timestamp_ntz, application string")
    got = {(r.value, r.first_period) for r in shifts.volume_shifts(df, ["application"]).collect()}
    assert got == {(v, "2024-01") for v in ("new", "old", "other")} | {("new", "2024-07"), ("other", "2024-07")}


def plain_kind(v):
    if v in exports.MISSING_TOKENS or v in (None, ""):
        return "missing"
    if re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63:
        return "integer"
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return "decimal"
    return "boolean" if v.lower() in ("true", "false") else "timestamp" if parse_ts(v) else "text"


def test_column_types_match_a_plain_reading(spark, tables):
    kinds, files = defaultdict(Counter), Counter()
    for r in read_export_files(spark, tables).collect():
        header, *records = [x for x in csv.reader(io.StringIO(r.content, newline="")) if x]
        for i, name in enumerate(map(exports.normalize_name, header)):
            files[name] += 1
            kinds[name].update(plain_kind(rec[i] if i < len(rec) else None) for rec in records)
    got = {r.column_name: r for r in jobs.export_column_types(spark, tables).collect()}
    assert {c: r.file_count for c, r in got.items()} == files
    for name, found in kinds.items():
        assert [got[name][f"{k}_count"] for k in exports.FIELD_KINDS] == [found[k] for k in exports.FIELD_KINDS]


def test_types_of_mixed_columns(spark, scratch):
    cells = {"i": ["1", "-2", "NA"], "d": ["1", "2.5e-3", ".5"], "big": ["9223372036854775808", "1", "1"], "b": ["TRUE", "false", ""],
             "t": ["2024-01-01 00:00:00", "1/Feb/24 3:04 PM", ""], "s": [" 1", "1", "x"], "none": ["", "null", "N/A"], "mix": ["1", "true", ""]}
    with open(f"{scratch}/a.csv", "w") as file:
        csv.writer(file).writerows([cells, *zip(*cells.values())])
    got = {r.column_name: r.data_type for r in exports.export_column_types(spark, scratch).collect()}
    assert got == {"i": "bigint", "d": "double", "big": "double", "b": "boolean", "t": "timestamp_ntz", "s": "string", "none": None, "mix": "string"}
