"""Months in which an application or issue type begins to bring more or fewer tickets.

A series is the monthly number of tickets with one value. Growth and season are
common to all tickets, so a series is measured by its share of all tickets of a
month. Its months are split into runs of constant share such that the likelihood
of the counts, less a price for every further run, is greatest. Only monthly
counts reach this step: a series has at most one row for every calendar month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.columns import period

#: Likelihood that a further run has to bring, and the difference below which two splits are equally good.
RUN_PRICE, EQUAL = 10.0, 1e-6
DIMENSIONS = ("application", "issue_type")


def best_runs(counts: np.ndarray, totals: np.ndarray, price: float = RUN_PRICE) -> list[tuple[int, int]]:
    """The best split of a series into runs ``(first, last + 1)``.

    Of equally good splits the one with fewest runs wins, then the one that changes first.
    """
    size = len(counts)
    y, e = (np.concatenate([[0], np.cumsum(x, dtype=np.float64)]) for x in (counts, totals))
    some = y[None, :] - y[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(some > 0, some * np.log(some / (e[None, :] - e[:, None])), 0.0)
    gain[np.tril_indices(size + 1)] = -np.inf                       # a run has at least one month
    most = gain[np.arange(size), np.arange(size) + 1].sum()         # every month on its own
    rest = [gain[:, size]]                                          # best value from each month on, by number of runs
    while len(rest) < size and most - price * len(rest) > max(r[0] for r in rest) - EQUAL:
        rest.append((gain + rest[-1][None, :]).max(1) - price)
    best = max(r[0] for r in rest)
    runs = next(i for i, r in enumerate(rest) if r[0] > best - EQUAL)
    found, at = [], 0
    for left in range(runs, 0, -1):
        value = gain[at] + rest[left - 1] - price
        end = int(np.flatnonzero(value > value.max() - EQUAL)[0])
        found.append((at, end))
        at = end
    return [*found, (at, size)]


def volume_shifts(t: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """``dimension, value, first_period, last_period, ticket_count, share``: the runs of every series.

    Rows without ``created`` and null values are left out. Months without any ticket do not count.
    """
    rows = t.where("created is not null").select(period().alias("period"), *dimensions)
    months = rows.groupBy("period").agg(F.count(F.lit(1)).alias("n")).orderBy("period").toPandas()   # one row a month
    totals, place = months["n"].to_numpy(), {p: i for i, p in enumerate(months["period"])}

    def split(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(totals), np.int64)
        counts[series["period"].map(place)] = series["n"]
        found = [(months["period"][a], months["period"][b - 1], counts[a:b].sum(), counts[a:b].sum() / totals[a:b].sum())
                 for a, b in best_runs(counts, totals)]
        out = pd.DataFrame(found, columns=["first_period", "last_period", "ticket_count", "share"])
        out.insert(0, "value", series["value"].iloc[0])
        out.insert(0, "dimension", series["dimension"].iloc[0])
        return out

    values = rows.select("period", F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])))
    counts = values.where("value is not null").groupBy("dimension", "value", "period").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("dimension", "value").applyInPandas(
        split, "dimension string, value string, first_period string, last_period string, ticket_count long, share double")
