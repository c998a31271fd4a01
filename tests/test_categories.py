"""Standard spellings of categories against a plain-Python version."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ticketlens import jobs
from ticketlens.operators import distributions
from ticketlens.session import work_path
from ticketlens.sources import storage
from ticketlens.sources.tables import read_tickets


def plain_standards(rows):
    counts = {c: Counter(r[c] for r in rows if r[c] is not None) for c in distributions.CATEGORIES}
    found = {}
    for column, values in counts.items():
        groups = defaultdict(list)
        for value, n in values.items():
            groups[value.strip(" \t\r\n").lower()].append((-n, value))
        found |= {(column, value, n): min(groups[value.strip(" \t\r\n").lower()])[1] for value, n in values.items()}
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_standards_and_cleaned_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = read_tickets(spark, tables).select("issue_id", "summary", *distributions.CATEGORIES).collect()
    got = {(r.column_name, r.value, r.ticket_count): r.standard_value for r in jobs.standardize_categories(spark, tables).collect()}
    want = plain_standards(rows)
    assert got == want
    new = {(column, value): standard for (column, value, _), standard in want.items()}
    cleaned = storage.read_version(spark, work_path(spark, "standardized", tables))
    assert cleaned.columns == read_tickets(spark, tables).columns
    expected = Counter((r.issue_id, r.summary, *(new.get((c, r[c])) for c in distributions.CATEGORIES)) for r in rows)
    assert Counter(map(tuple, cleaned.select("issue_id", "summary", *distributions.CATEGORIES).collect())) == expected
    again = distributions.category_standards(cleaned)
    assert again.where("value <> standard_value").count() == 0


def test_case_of_all_scripts_and_inner_spaces(spark):
    values = ["Größe", "GRÖSSE", "größe ", "ΑΒΓ", "αβγ", "ДА", "да\n", "a b", "a  b", "A B", "", "  ", "é", "e"]
    t = spark.createDataFrame([(v,) for v in values + ["да\n"]], "status string")
    got = {r.value: r.standard_value for r in distributions.category_standards(t, ["status"]).collect()}
    assert got == {"Größe": "Größe", "größe ": "Größe", "GRÖSSE": "GRÖSSE", "ΑΒΓ": "ΑΒΓ", "αβγ": "ΑΒΓ", "ДА": "да\n", "да\n": "да\n",
                   "a b": "A B", "A B": "A B", "a  b": "a  b", "": "", "  ": "", "é": "é", "e": "e"}
