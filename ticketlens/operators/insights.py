"""Threshold rules over the analyses, and the report's ordered insight list.

Each rule reads the already rounded and cut results of one analysis and
returns zero or one row ``(rule_id, subject, value, baseline, message)``.
All comparisons are strict. Rules operate on small aggregates (at most a few
dozen rows), so their cost is the analysis they read.

Given columns ``by``, a rule reads the results of many reports in one table and
returns at most one row for every value of these columns, which come first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.columns import duration_micros, mean_hours, priority_class, round2
from ticketlens.operators.bottlenecks import DEFAULT_AS_OF, overloaded_assignees, stale_summary
from ticketlens.operators.distributions import application_top_issues, issue_type_distribution
from ticketlens.operators.resolution import resolution_stats
from ticketlens.operators.team import team_performance
from ticketlens.operators.trends import monthly_volume

# Thresholds of the rules.
ISSUE_CONCENTRATION_PCT = 60.0
APPLICATION_CONCENTRATION_PCT = 70.0
SLOW_RESOLUTION_HOURS = 72.0
SKEW_FACTOR = 2.0
WORKLOAD_CONCENTRATION_PCT = 50.0
LOW_RESOLUTION_RATE_PCT = 70.0
LOW_RATE_MIN_TICKETS = 50
STALE_BACKLOG_TICKETS = 1000
OVERLOADED_OPEN_TICKETS = 100

# Order of the rules in the report: trends are analysed before bottlenecks.
RULE_ORDER = ("top_issue_type", "issue_concentration", "top_application",
              "application_concentration", "slow_resolution", "resolution_skew",
              "priority_inversion", "workload_concentration", "low_resolution_rate",
              "volume_rising", "volume_falling", "stale_backlog", "overloaded_assignee")


def _fmt(c: Column, decimals: int = 1) -> Column:
    return F.format_number(c, decimals)


def _rule(df: DataFrame, by: Sequence[str], rule_id: str, subject, value, baseline, message) -> DataFrame:
    def as_col(x, kind):
        if isinstance(x, Column):
            return x.cast(kind)
        return F.lit(x).cast(kind)
    return df.select(*by, F.lit(rule_id).alias("rule_id"), as_col(subject, "string").alias("subject"),
                     as_col(value, "double").alias("value"), as_col(baseline, "double").alias("baseline"),
                     message.alias("message"))


# Rules over the analysis results they read. Each takes the (small) result
# DataFrame of one analysis, so a report evaluates them on its written sections.
def rule_top_issue_type(issue_types: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    first = issue_types.where(F.col("issue_rank") == 1)
    msg = F.format_string("%s is the most common issue type, %s%% of typed tickets.",
                          F.col("issue_type"), _fmt(F.col("percentage"), 2))
    return _rule(first, by, "top_issue_type", F.col("issue_type"), F.col("percentage"), None, msg)


def rule_issue_concentration(issue_types: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    top5 = issue_types.where(F.col("issue_rank") <= 5).groupBy(*by).agg(
        F.sum("percentage").alias("s"), F.count(F.lit(1)).alias("n"))
    fired = top5.where((F.col("n") > 0) & (F.col("s") > ISSUE_CONCENTRATION_PCT))
    msg = F.format_string("The five most common issue types hold %s%% of typed tickets.",
                          _fmt(F.col("s")))
    return _rule(fired, by, "issue_concentration", None, F.col("s"), ISSUE_CONCENTRATION_PCT, msg)


def rule_top_application(app_issues: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    first = app_issues.where((F.col("app_rank") == 1) & (F.col("issue_rank") == 1))
    msg = F.format_string("%s has the most tickets (%s).",
                          F.coalesce(F.col("application"), F.lit("(no application)")),
                          _fmt(F.col("total_issues"), 0))
    return _rule(first, by, "top_application", F.col("application"), F.col("total_issues"), None, msg)


def rule_application_concentration(app_issues: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    apps = app_issues.select(*by, "app_rank", "total_issues").distinct()
    agg = apps.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                F.sum(F.when(F.col("app_rank") <= 3, F.col("total_issues"))).alias("top3"),
                                F.sum("total_issues").alias("all"))
    share = 100.0 * F.col("top3") / F.col("all")
    fired = agg.where((F.col("n") >= 2) & (share > APPLICATION_CONCENTRATION_PCT))
    msg = F.format_string("The top three applications hold %s%% of the busiest applications' tickets.",
                          _fmt(share))
    return _rule(fired, by, "application_concentration", None, share, APPLICATION_CONCENTRATION_PCT, msg)


def rule_slow_resolution(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    s = stats.where(F.col("mean_hours") > SLOW_RESOLUTION_HOURS)
    msg = F.format_string("Tickets take %s hours (%s days) to resolve on average.",
                          _fmt(F.col("mean_hours")), _fmt(F.col("mean_hours") / 24))
    return _rule(s, by, "slow_resolution", None, F.col("mean_hours"), SLOW_RESOLUTION_HOURS, msg)


def rule_resolution_skew(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    s = stats.where(F.col("mean_hours") > SKEW_FACTOR * F.col("median_hours"))
    msg = F.format_string("Resolution times have a long tail: mean %s hours against median %s hours.",
                          _fmt(F.col("mean_hours")), _fmt(F.col("median_hours")))
    return _rule(s, by, "resolution_skew", None, F.col("mean_hours"), F.col("median_hours"), msg)


def priority_class_means(t: DataFrame) -> DataFrame:
    """Pooled mean positive duration of the high and low priority classes, rounded."""
    cls = priority_class()
    rows = t.where(duration_micros() > 0).select(cls.alias("c"), duration_micros().alias("us"))
    agg = rows.agg(mean_hours(F.when(F.col("c") == "high", F.col("us"))).alias("hm"),
                   mean_hours(F.when(F.col("c") == "low", F.col("us"))).alias("lm"))
    return agg.select(round2("hm").alias("high_mean"), round2("lm").alias("low_mean"))


def rule_priority_inversion(class_means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    hm, lm = F.col("high_mean"), F.col("low_mean")
    fired = class_means.where(hm.isNotNull() & lm.isNotNull() & (hm > lm))
    msg = F.format_string("High-priority tickets take longer (%s h) than low-priority ones (%s h).",
                          _fmt(hm), _fmt(lm))
    return _rule(fired, by, "priority_inversion", "high", hm, lm, msg)


def rule_workload_concentration(team: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    agg = team.groupBy(*by).agg(F.sum(F.when(F.col("member_rank") <= 5, F.col("total_tickets"))).alias("top5"),
                                F.sum("total_tickets").alias("all"))
    share = 100.0 * F.col("top5") / F.col("all")
    fired = agg.where(F.col("all").isNotNull() & (share > WORKLOAD_CONCENTRATION_PCT))
    msg = F.format_string("The five busiest assignees handle %s%% of the top twenty's tickets.",
                          _fmt(share))
    return _rule(fired, by, "workload_concentration", None, share, WORKLOAD_CONCENTRATION_PCT, msg)


def rule_low_resolution_rate(team: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    agg = team.groupBy(*by).agg(F.count_if((F.col("resolution_rate") < LOW_RESOLUTION_RATE_PCT)
                                           & (F.col("total_tickets") > LOW_RATE_MIN_TICKETS)).alias("n"))
    fired = agg.where(F.col("n") > 0)
    msg = F.format_string("%d busy assignees resolve fewer than 70%% of their tickets.", F.col("n"))
    return _rule(fired, by, "low_resolution_rate", None, F.col("n"), LOW_RESOLUTION_RATE_PCT, msg)


def _last_three(months: DataFrame, by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.col("period").desc())     # at most 24 months of a report reach this window
    seq = months.select(*by, "period", F.col("total_tickets").alias("c"),
                        F.lead("total_tickets", 1).over(w).alias("b"),
                        F.lead("total_tickets", 2).over(w).alias("a"), F.row_number().over(w).alias("_back"))
    return seq.where((F.col("_back") == 1) & F.col("a").isNotNull())


def rule_volume_rising(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    s = _last_three(months, by).where((F.col("a") < F.col("b")) & (F.col("b") < F.col("c")))
    value = (F.col("c") - F.col("a")) / F.col("a") * 100.0
    msg = F.format_string("Ticket volume rose %s%% over the last three months.", _fmt(value))
    return _rule(s, by, "volume_rising", F.col("period"), value, F.col("a"), msg)


def rule_volume_falling(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    s = _last_three(months, by).where((F.col("a") > F.col("b")) & (F.col("b") > F.col("c")))
    value = (F.col("a") - F.col("c")) / F.col("a") * 100.0
    msg = F.format_string("Ticket volume fell %s%% over the last three months.", _fmt(value))
    return _rule(s, by, "volume_falling", F.col("period"), value, F.col("a"), msg)


def rule_stale_backlog(stale: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    s = stale.where(F.col("stale_total") > STALE_BACKLOG_TICKETS)
    msg = F.format_string("%s open tickets have not been updated for 30 days.",
                          _fmt(F.col("stale_total"), 0))
    return _rule(s, by, "stale_backlog", None, F.col("stale_total"), STALE_BACKLOG_TICKETS, msg)


def rule_overloaded_assignee(loads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    first = loads.where((F.col("load_rank") == 1) & (F.col("open_tickets") > OVERLOADED_OPEN_TICKETS))
    msg = F.format_string("%s holds %s open tickets.", F.col("assignee"),
                          _fmt(F.col("open_tickets"), 0))
    return _rule(first, by, "overloaded_assignee", F.col("assignee"), F.col("open_tickets"),
                 OVERLOADED_OPEN_TICKETS, msg)


# Which analysis result each rule reads, and how to compute it from tickets.
RULE_INPUTS: dict[str, tuple[str, Callable]] = {
    "top_issue_type": ("issue_type_distribution", issue_type_distribution),
    "issue_concentration": ("issue_type_distribution", issue_type_distribution),
    "top_application": ("application_top_issues", application_top_issues),
    "application_concentration": ("application_top_issues", application_top_issues),
    "slow_resolution": ("resolution_stats", resolution_stats),
    "resolution_skew": ("resolution_stats", resolution_stats),
    "priority_inversion": ("priority_class_means", priority_class_means),
    "workload_concentration": ("team_performance", team_performance),
    "low_resolution_rate": ("team_performance", team_performance),
    "volume_rising": ("monthly_volume", monthly_volume),
    "volume_falling": ("monthly_volume", monthly_volume),
    "stale_backlog": ("stale_summary", stale_summary),
    "overloaded_assignee": ("overloaded_assignees", overloaded_assignees),
}

RULE_FUNCTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_issue_type": rule_top_issue_type,
    "issue_concentration": rule_issue_concentration,
    "top_application": rule_top_application,
    "application_concentration": rule_application_concentration,
    "slow_resolution": rule_slow_resolution,
    "resolution_skew": rule_resolution_skew,
    "priority_inversion": rule_priority_inversion,
    "workload_concentration": rule_workload_concentration,
    "low_resolution_rate": rule_low_resolution_rate,
    "volume_rising": rule_volume_rising,
    "volume_falling": rule_volume_falling,
    "stale_backlog": rule_stale_backlog,
    "overloaded_assignee": rule_overloaded_assignee,
}


def rule_sections_fns(as_of: str = DEFAULT_AS_OF, rules=RULE_ORDER) -> dict[str, Callable]:
    """Name and tickets-to-result function of every analysis the rules read."""
    out = {}
    for rule_id in rules:
        name, fn = RULE_INPUTS[rule_id]
        if name == "stale_summary":
            out[name] = lambda t, _fn=fn: _fn(t, as_of)
        else:
            out.setdefault(name, fn)
    return out


def rule_sections(t: DataFrame, as_of: str = DEFAULT_AS_OF, rules=RULE_ORDER) -> dict[str, DataFrame]:
    """The analysis results the given rules read, computed from tickets."""
    out = {}
    for rule_id in rules:
        name, fn = RULE_INPUTS[rule_id]
        if name not in out:
            out[name] = fn(t, as_of) if name == "stale_summary" else fn(t)
    return out


def _single(rule_id: str):
    def run(t: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        return RULE_FUNCTIONS[rule_id](rule_sections(t, as_of, [rule_id])[RULE_INPUTS[rule_id][0]])
    run.__name__ = f"insight_{rule_id}"
    return run


insight_top_issue_type = _single("top_issue_type")
insight_issue_concentration = _single("issue_concentration")
insight_top_application = _single("top_application")
insight_application_concentration = _single("application_concentration")
insight_slow_resolution = _single("slow_resolution")
insight_resolution_skew = _single("resolution_skew")
insight_priority_inversion = _single("priority_inversion")
insight_workload_concentration = _single("workload_concentration")
insight_low_resolution_rate = _single("low_resolution_rate")
insight_volume_rising = _single("volume_rising")
insight_volume_falling = _single("volume_falling")
insight_stale_backlog = _single("stale_backlog")
insight_overloaded_assignee = _single("overloaded_assignee")

insight_top_issue_type.__doc__ = "The commonest issue type and its rounded share of typed rows."
insight_issue_concentration.__doc__ = "Fires when the five commonest types' rounded shares sum above 60."
insight_top_application.__doc__ = "The application (possibly the null group) with most rows."
insight_application_concentration.__doc__ = (
    "Fires when the top three of at most fifteen applications hold over 70% of their rows.")
insight_slow_resolution.__doc__ = "Fires when the rounded mean positive resolution time exceeds 72 hours."
insight_resolution_skew.__doc__ = "Fires when the rounded mean exceeds twice the rounded median."
insight_priority_inversion.__doc__ = "Fires when the pooled high class resolves slower than the low class."
insight_workload_concentration.__doc__ = (
    "Fires when the five busiest of the top twenty hold more than half of their rows.")
insight_low_resolution_rate.__doc__ = "Fires when busy team members resolve fewer than 70% of tickets."
insight_volume_rising.__doc__ = "Fires when the last three observed months rise strictly."
insight_volume_falling.__doc__ = "Fires when the last three observed months fall strictly."
insight_stale_backlog.__doc__ = "Fires when more than 1,000 open tickets had no update for 30 days."
insight_overloaded_assignee.__doc__ = "Fires when the assignee with most open tickets holds more than 100."


def answerable(sections) -> list[str]:
    """The rules, in report order, whose analysis is among the named sections."""
    return [rule for rule in RULE_ORDER if RULE_INPUTS[rule][0] in sections]


def collect_fired(sections: dict[str, DataFrame], rules=RULE_ORDER, summary_size: int = 5,
                  by: Sequence[str] = ()) -> DataFrame:
    """Evaluate the rules on precomputed analysis results; number the fired ones in order."""
    parts = [RULE_FUNCTIONS[r](sections[RULE_INPUTS[r][0]], by).withColumn("_order", F.lit(i))
             for i, r in enumerate(rules)]
    fired = parts[0]
    for p in parts[1:]:
        fired = fired.unionByName(p)
    # At most one row per rule and report reaches this window.
    numbered = fired.withColumn("ordinal", F.row_number().over(Window.partitionBy(*by).orderBy("_order")))
    return numbered.select(*by, "ordinal", "rule_id", "subject", "value", "baseline", "message",
                           (F.col("ordinal") <= summary_size).alias("in_summary"))


def insights(t: DataFrame, as_of: str = DEFAULT_AS_OF, rules=RULE_ORDER, summary_size: int = 5) -> DataFrame:
    """Every rule that fires, numbered in report order; the first five are in the summary."""
    return collect_fired(rule_sections(t, as_of, rules), rules, summary_size)
