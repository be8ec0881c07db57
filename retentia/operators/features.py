"""Point-in-time account features.

For a snapshot date ``snap`` every account alive on that day gets one row of
contract, usage, support and billing features computed only from facts dated
on or before ``snap``; the optional label looks 90 days ahead.

Scale notes: each fact table is reduced to one row per account by a single
conditional aggregate (all its windows in one pass, partial aggregation on the
map side, so a very large account costs one pre-aggregated row per task), and
only those per-account rows are joined to the alive accounts. Date filters sit
directly on the scans so Parquet row groups outside the windows are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia import config
from retentia.functions.numeric import clip, floor_at
from retentia.schemas import FEATURE_COLUMNS
from retentia.sources.tables import latest_usage, unique_invoices, unique_tickets


def as_snapshot_date(snap: dt.date | str) -> dt.date:
    """Validate a snapshot date (a date or an ISO ``yyyy-mm-dd`` string)."""
    if isinstance(snap, dt.datetime):
        return snap.date()
    if isinstance(snap, dt.date):
        return snap
    if isinstance(snap, str):
        try:
            return dt.date.fromisoformat(snap.strip())
        except ValueError as exc:
            raise ValueError(f"snapshot date {snap!r} is not a valid yyyy-mm-dd date") from exc
    raise ValueError(f"snapshot date {snap!r} is not a date")


def _snap_col(snap: dt.date | F.Column) -> F.Column:
    return snap if isinstance(snap, F.Column) else F.lit(snap)


def _window(date_col: str, snap: dt.date | F.Column, days: int, offset_days: int = 0) -> F.Column:
    """Dates in (snap - offset - days, snap - offset]: open below, closed above."""
    hi = F.date_sub(_snap_col(snap), offset_days)
    return (F.col(date_col) > F.date_sub(hi, days)) & (F.col(date_col) <= hi)


SNAP = "snapshot_date"
#: Up to so many snapshots, facts are copied to each one that holds them.
FEW_SNAPSHOTS = 4


def _snapshot_dates(snaps) -> list[dt.date]:
    dates = sorted({as_snapshot_date(s) for s in ([snaps] if isinstance(snaps, (str, dt.date)) else snaps)})
    if not dates:
        raise ValueError("at least one snapshot date is required")
    return dates


def _first_snapshot(date: F.Column, snaps: list[dt.date]) -> F.Column:
    """Place, from 0, of the first snapshot on or after a date; their number if there is none."""
    return sum(((date > F.lit(s)).cast("int") for s in snaps), F.lit(0))


def tag_snapshots(df: DataFrame, date_col: str, snaps: list[dt.date], lookback_days: int | None) -> DataFrame:
    """Pair each fact with every snapshot whose window holds it: dates in
    (s - lookback, s], or any date up to s without a lookback. The date filter
    on the widest span is pushed to the scan."""
    date = F.col(date_col)
    span, end = date <= F.lit(snaps[-1]), F.lit(len(snaps))
    if lookback_days is not None:
        span = span & (date > F.date_sub(F.lit(snaps[0]), lookback_days))
        end = _first_snapshot(F.date_add(date, lookback_days), snaps)
    first = _first_snapshot(date, snaps)
    return (df.where(span).where(first < end)
            .select("*", F.explode(F.slice(F.array(*map(F.lit, snaps)), first + 1, end - first)).alias(SNAP)))


def running_windows(facts: DataFrame, date_col: str, snaps: list[dt.date], edges: tuple[int, ...],
                    windows: dict[str, Callable[[F.Column], F.Column]], sums: dict[str, tuple[str, F.Column]],
                    latest: dict[str, F.Column] | None = None) -> DataFrame:
    """Sums over trailing windows at many snapshots, from the facts that enter and leave them.

    ``windows`` names functions that tell for a snapshot date whether the window
    holds the fact, and ``edges`` lists the days after a fact's date on which it
    enters or leaves one. ``sums`` maps a name to a window and an exact (integer
    or decimal) value. At the first snapshot from an edge on, the value is added
    or taken away again, and a running total gives the sum. So a fact counts only
    a few times, however many snapshots hold it. ``latest`` maps a name to a
    value whose largest so far is wanted.

    One row per customer_id and snapshot with facts in a window; others may be
    missing. Sums over empty windows are 0.
    """
    latest = latest or {}
    newest = [F.max(value).alias(name) for name, value in latest.items()]
    if len(snaps) <= FEW_SNAPSHOTS:
        # Copying a fact to each snapshot that holds it takes less than a running total.
        held = tag_snapshots(facts, date_col, snaps, None if latest else max(edges)).select(
            "*", *[holds(F.col(SNAP)).alias(f"_in_{name}") for name, holds in windows.items()])
        return held.groupBy("customer_id", SNAP).agg(*[
            F.coalesce(F.sum(F.when(F.col(f"_in_{window}"), value)), F.lit(0)).alias(name) for name, (window, value) in sums.items()], *newest)
    dates = F.array(*map(F.lit, snaps))
    places = F.array_distinct(F.array(*[_first_snapshot(F.date_add(date_col, days), snaps) for days in edges]))
    held = {name: (holds(F.col("_now")), F.coalesce(holds(F.col("_before")), F.lit(False))) for name, holds in windows.items()}

    def change(window: str, value: F.Column) -> F.Column:
        turn = F.col(f"_turn_{window}")
        return F.coalesce(F.sum(F.when(turn == 1, value).when(turn == -1, -value)), F.lit(0))

    changes = (facts.select("*", F.explode(places).alias("_at")).where(F.col("_at") < len(snaps))
               .select("*", F.get(dates, F.col("_at")).alias("_now"), F.get(dates, F.col("_at") - 1).alias("_before"))
               .select("*", *[(now.cast("int") - before.cast("int")).alias(f"_turn_{name}") for name, (now, before) in held.items()])
               .groupBy("customer_id", "_at").agg(*[change(*of).alias(name) for name, of in sums.items()], *newest))
    upto = Window.partitionBy("customer_id").orderBy("_at")
    until = F.lead("_at", 1, len(snaps)).over(upto)
    running = changes.select("customer_id", "_at", until.alias("_until"), *[F.sum(name).over(upto).alias(name) for name in sums],
                             *[F.max(name).over(upto).alias(name) for name in latest])
    return running.select("customer_id", F.explode(F.slice(dates, F.col("_at") + 1, F.col("_until") - F.col("_at"))).alias(SNAP),
                          *sums, *latest)


def _mean(total: str, count: str) -> F.Column:
    """Null without values. The total is exact, so the order of summation does not matter."""
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def alive_accounts_at(tables: dict[str, DataFrame], snaps) -> DataFrame:
    """Alive accounts at each snapshot date (one row per account and date)."""
    snaps = _snapshot_dates(snaps)
    subs = tag_snapshots(tables["subscriptions"], "start_date", snaps, None)
    churn = tables["churn_events"].select("customer_id", F.col("churn_date").alias("_churn_date"))
    live = (subs.join(churn, "customer_id", "left")
            .where(F.col("_churn_date").isNull() | (F.col("_churn_date") > F.col(SNAP))))
    cols = [c for c in tables["subscriptions"].columns if c != "customer_id"]
    chosen = (live.groupBy("customer_id", SNAP)
              .agg(F.max_by(F.struct(*cols), F.struct("start_date", "subscription_id")).alias("_s"))
              .select("customer_id", SNAP, "_s.*"))
    customers = tables["customers"].select("customer_id", "signup_date", "segment", "industry",
                                           "acquisition_channel", "state")
    # plans is a fixed lookup of a handful of rows.
    plans = F.broadcast(tables["plans"].select("plan_id", "tier", "features_available"))
    return (chosen.join(customers, "customer_id", "left")
            .join(plans, "plan_id", "left")
            .select("customer_id", SNAP, "subscription_id", "plan_id",
                    "tier", "features_available", "start_date", "signup_date", "segment", "industry",
                    "acquisition_channel", "state", "mrr", "discount_pct", "billing_cycle",
                    "seats_licensed"))


def alive_accounts(tables: dict[str, DataFrame], snap: dt.date | str) -> DataFrame:
    """Accounts with a subscription started by ``snap`` and no churn event on
    or before it, with their chosen subscription, customer and plan attributes.

    The chosen subscription is the latest started by ``snap`` (largest id on a
    tie). Subscription status and end date are deliberately ignored: churn is
    taken from the churn events.
    """
    return alive_accounts_at(tables, [as_snapshot_date(snap)])


def contract_features(alive: DataFrame, snap: dt.date | str) -> DataFrame:
    """Revenue, annual revenue (12 x MRR), tenure in 30.44-day months (1 dp,
    half to even) and the plan attributes of each alive account."""
    snap = as_snapshot_date(snap)
    return alive.select(
        "customer_id", "mrr",
        (F.col("mrr") * 12).cast("decimal(14,2)").alias("arr"),
        "discount_pct", "seats_licensed", "features_available",
        _tenure(F.lit(snap)),
        "billing_cycle", "tier")


def _tenure(snap: F.Column) -> F.Column:
    return F.bround(F.datediff(snap, F.col("signup_date")) / F.lit(config.DAYS_PER_MONTH), 1).alias("tenure_months")


def trailing_window_agg(df: DataFrame, date_col: str, snap: dt.date | str, days: int,
                        by: str, aggs: dict[str, F.Column], prefix: str,
                        defaults: dict[str, object] | None = None,
                        keys: DataFrame | None = None) -> DataFrame:
    """Aggregates per ``by`` over facts dated in (snap - days, snap].

    ``aggs`` maps output names to aggregate expressions; outputs are prefixed.
    With ``keys`` (one row per key), every key is returned and keys without
    facts get ``defaults`` (0 unless given), so an empty window still yields
    the full set of columns.
    """
    snap = as_snapshot_date(snap)
    windowed = df.where(_window(date_col, snap, days))
    out = windowed.groupBy(by).agg(*[expr.alias(f"{prefix}{name}") for name, expr in aggs.items()])
    if keys is None:
        return out
    defaults = defaults or {}
    joined = keys.select(by).join(out, by, "left")
    return joined.select(by, *[F.coalesce(F.col(f"{prefix}{n}"), F.lit(defaults.get(n, 0))).alias(f"{prefix}{n}")
                               for n in aggs])


def usage_aggregates_at(usage: DataFrame, snaps) -> DataFrame:
    """One row per account and snapshot with usage in the three windows and
    the last active month, from cleaned usage (latest ``loaded_at`` per month).

    The usage is hash-partitioned by account once; the per-month dedupe and
    the per-account aggregates both reuse that partitioning.
    """
    snaps = _snapshot_dates(snaps)
    cleaned = latest_usage(usage.where(F.col("month_start") <= F.lit(max(snaps))).repartition("customer_id"))
    within = lambda days, offset=0: lambda snap: _window("month_start", snap, days, offset)
    windows = {"u3": within(92), "prev": within(92, 92), "u1": within(31)}
    value, known = F.col, lambda c: F.col(c).isNotNull().cast("int")
    running = running_windows(cleaned, "month_start", snaps, (0, 31, 92, 184), windows, {
        "u3m_logins": ("u3", value("logins")),
        "u3m_active_days": ("u3", value("active_days")),
        "u3m_api_calls": ("u3", value("api_calls")),
        "u_prev3m_logins": ("prev", value("logins")),
        "u_prev3m_api_calls": ("prev", value("api_calls")),
        "u1m_logins": ("u1", value("logins")),
        "u1m_active_days": ("u1", value("active_days")),
        "_u3_seats": ("u3", value("seats_active")), "_u3_seats_n": ("u3", known("seats_active")),
        "_u3_features": ("u3", value("features_used")), "_u3_features_n": ("u3", known("features_used")),
        "_prev_seats": ("prev", value("seats_active")), "_prev_seats_n": ("prev", known("seats_active")),
        "_u1_seats": ("u1", value("seats_active")), "_u1_seats_n": ("u1", known("seats_active")),
    }, {"last_active_month": F.when(F.col("logins") > 0, F.col("month_start"))})
    return running.select(
        "customer_id", SNAP, "u3m_logins", "u3m_active_days", "u3m_api_calls", "u_prev3m_logins", "u_prev3m_api_calls",
        "u1m_logins", "u1m_active_days", "last_active_month",
        _mean("_u3_seats", "_u3_seats_n").alias("u3m_seats_active"),
        _mean("_u3_features", "_u3_features_n").alias("u3m_features_used"),
        _mean("_prev_seats", "_prev_seats_n").alias("u_prev3m_seats_active"),
        _mean("_u1_seats", "_u1_seats_n").alias("u1m_seats_active"))


def usage_aggregates(usage: DataFrame, snap: dt.date | str) -> DataFrame:
    """Usage aggregates of every account at one snapshot (no defaults)."""
    return usage_aggregates_at(usage, [as_snapshot_date(snap)]).drop(SNAP)


USAGE_LONG = ("u3m_logins", "u3m_active_days", "u3m_api_calls", "u_prev3m_logins",
              "u_prev3m_api_calls", "u1m_logins", "u1m_active_days")
USAGE_DOUBLE = ("u3m_seats_active", "u3m_features_used", "u_prev3m_seats_active", "u1m_seats_active")


def usage_window_features(alive: DataFrame, usage: DataFrame, snap: dt.date | str) -> DataFrame:
    """Usage sums and means per alive account over the last 92 days, the 92
    days before and the last 31 days; 0 where a window has no rows."""
    agg = usage_aggregates(usage, snap)
    joined = alive.select("customer_id").join(agg, "customer_id", "left")
    order = ("u3m_logins", "u3m_active_days", "u3m_seats_active", "u3m_features_used", "u3m_api_calls",
             "u_prev3m_logins", "u_prev3m_seats_active", "u_prev3m_api_calls", "u1m_logins",
             "u1m_active_days", "u1m_seats_active")
    return joined.select("customer_id", *_usage_exprs()).select("customer_id", *order)


def engagement_ratio_columns() -> list[F.Column]:
    """Seat utilisation, feature adoption, logins per seat, active-day rate."""
    seats = floor_at(F.col("seats_licensed").cast("double"), 1.0)
    return [
        clip(F.col("u3m_seats_active") / seats, 0.0, 1.0).alias("seat_utilisation"),
        clip(F.col("u3m_features_used") / floor_at(F.col("features_available").cast("double"), 1.0), 0.0, 1.0)
        .alias("feature_adoption"),
        (F.col("u3m_logins") / seats).alias("logins_per_seat_3m"),
        clip(F.col("u3m_active_days") / F.lit(66.0), 0.0, 1.0).alias("active_day_rate_3m"),
    ]


def trend_columns() -> list[F.Column]:
    """Last three months against the three before, as fractions in [-1, 3]."""
    def trend(now: str, before: str) -> F.Column:
        b = F.col(before).cast("double")
        raw = F.when(b > 0, (F.col(now) - b) / b).otherwise(F.lit(0.0))
        return clip(raw, -1.0, 3.0)

    return [trend("u3m_logins", "u_prev3m_logins").alias("login_trend_pct"),
            trend("u3m_seats_active", "u_prev3m_seats_active").alias("seat_trend_pct")]


def recency_column(snap: dt.date | F.Column) -> F.Column:
    """Months since the last month with logins (99 if none), clipped, 1 dp."""
    months = F.datediff(_snap_col(snap), F.col("last_active_month")) / F.lit(config.DAYS_PER_MONTH)
    return F.bround(clip(F.coalesce(months, F.lit(99.0)), 0.0, 99.0), 1).alias("months_since_activity")


def support_aggregates_at(tickets: DataFrame, snaps) -> DataFrame:
    """One row per account and snapshot with 90- and 365-day ticket features
    (no defaults)."""
    snaps = _snapshot_dates(snaps)
    # Deduplicating after the date filter is safe: repeated ticket ids are exact copies.
    lo, hi = min(snaps), max(snaps)
    cleaned = unique_tickets(tickets.where((F.col("created_at") > F.date_sub(F.lit(lo), 365))
                                           & (F.col("created_at") <= F.lit(hi))).select(
        "ticket_id", "customer_id", "created_at", "severity", "resolution_hours", "csat_score", "is_escalated"))
    windows = {"t90": lambda snap: _window("created_at", snap, 90), "t365": lambda snap: _window("created_at", snap, 365)}
    high = F.upper(F.trim(F.col("severity"))).isin("HIGH", "CRITICAL")
    one, known = F.lit(1), lambda c: F.col(c).isNotNull().cast("int")
    running = running_windows(cleaned, "created_at", snaps, (0, 90, 365), windows, {
        "t90_tickets": ("t90", one),
        "t90_high_sev": ("t90", F.when(high, 1)),
        "t90_escalations": ("t90", F.col("is_escalated")),
        "t365_tickets": ("t365", one),
        "_t90_csat": ("t90", F.col("csat_score")), "_t90_csat_n": ("t90", known("csat_score")),
        "_t90_hours": ("t90", F.col("resolution_hours")), "_t90_hours_n": ("t90", known("resolution_hours")),
        "_t365_csat": ("t365", F.col("csat_score")), "_t365_csat_n": ("t365", known("csat_score")),
    })
    return running.select(
        "customer_id", SNAP, "t90_tickets", "t90_high_sev", "t90_escalations", "t365_tickets",
        _mean("_t90_csat", "_t90_csat_n").alias("t90_avg_csat"),
        _mean("_t90_hours", "_t90_hours_n").alias("t90_avg_resolution_h"),
        _mean("_t365_csat", "_t365_csat_n").alias("t365_avg_csat"))


def support_aggregates(tickets: DataFrame, snap: dt.date | str) -> DataFrame:
    """Ticket aggregates of every account at one snapshot (no defaults)."""
    return support_aggregates_at(tickets, [as_snapshot_date(snap)]).drop(SNAP)


def support_window_features(alive: DataFrame, tickets: DataFrame, snap: dt.date | str) -> DataFrame:
    """Ticket volume, severity, escalations, CSAT (4.0 when none) and
    resolution time per alive account over the last 90 and 365 days."""
    agg = support_aggregates(tickets, snap)
    joined = alive.select("customer_id", "seats_licensed").join(agg, "customer_id", "left")
    return joined.select("customer_id", *_support_exprs())


def billing_aggregates_at(invoices: DataFrame, snaps) -> DataFrame:
    """One row per account and snapshot with 180-day invoice features."""
    snaps = _snapshot_dates(snaps)
    lo, hi = min(snaps), max(snaps)
    cleaned = unique_invoices(invoices.where((F.col("invoice_date") > F.date_sub(F.lit(lo), 180))
                                             & (F.col("invoice_date") <= F.lit(hi))).select(
        "invoice_id", "customer_id", "invoice_date", "days_late", "status"))
    tagged = tag_snapshots(cleaned, "invoice_date", snaps, 180)
    failed = F.upper(F.trim(F.col("status"))) == F.lit("FAILED")
    return tagged.groupBy("customer_id", SNAP).agg(
        F.count(F.lit(1)).alias("p180_invoices"),
        F.count(F.when(F.col("days_late") > 0, F.lit(1))).alias("p180_late"),
        F.count(F.when(failed, F.lit(1))).alias("p180_failed"),
        F.avg(F.col("days_late").cast("double")).alias("p180_avg_days_late"),
        F.max("days_late").alias("p180_max_days_late"),
    )


def billing_aggregates(invoices: DataFrame, snap: dt.date | str) -> DataFrame:
    """Invoice aggregates of every account at one snapshot (no defaults)."""
    return billing_aggregates_at(invoices, [as_snapshot_date(snap)]).drop(SNAP)


def billing_window_features(alive: DataFrame, invoices: DataFrame, snap: dt.date | str) -> DataFrame:
    """Invoice count, late and failed payments and lateness per alive account
    over the last 180 days; 0 without invoices."""
    agg = billing_aggregates(invoices, snap)
    joined = alive.select("customer_id").join(agg, "customer_id", "left")
    return joined.select("customer_id", *_billing_exprs())


def churn_label(alive: DataFrame, churn_events: DataFrame, snap: dt.date | str,
                horizon_days: int = config.HORIZON_DAYS) -> DataFrame:
    """churned_90d = 1 when the churn date lies in (snap, snap + 90 days]."""
    snap = as_snapshot_date(snap)
    ev = churn_events.select("customer_id", "churn_date")
    hit = (F.col("churn_date") > F.lit(snap)) & (F.col("churn_date") <= F.date_add(F.lit(snap), horizon_days))
    return (alive.select("customer_id", "snapshot_date").join(ev, "customer_id", "left")
            .select("customer_id", "snapshot_date", F.when(hit, 1).otherwise(0).cast("int").alias("churned_90d")))


def feature_snapshots(tables: dict[str, DataFrame], snaps, with_label: bool = False) -> DataFrame:
    """The 40-feature rows of every account alive at each of ``snaps``.

    All snapshot dates are built in one pass: usage and tickets are added up
    as they enter and leave the windows, invoices are paired with the few
    snapshots whose window holds them, and the three results are joined to the
    alive accounts. Facts
    after a snapshot never enter its features, and the churn reason is never
    read.
    """
    snaps = _snapshot_dates(snaps)
    alive = alive_accounts_at(tables, snaps)
    base = alive.select(
        "customer_id", SNAP, "segment", "industry", "acquisition_channel", "state",
        "billing_cycle", "tier", "mrr",
        (F.col("mrr") * 12).cast("decimal(14,2)").alias("arr"),
        "discount_pct", "seats_licensed", "features_available", _tenure(F.col(SNAP)))
    keys = ["customer_id", SNAP]
    joined = (base.join(usage_aggregates_at(tables["usage_monthly"], snaps), keys, "left")
              .join(support_aggregates_at(tables["support_tickets"], snaps), keys, "left")
              .join(billing_aggregates_at(tables["invoices"], snaps), keys, "left"))
    if with_label:
        ev = tables["churn_events"].select("customer_id", F.col("churn_date").alias("_churn_date"))
        joined = joined.join(ev, "customer_id", "left")
    staged = joined.select(
        *base.columns, *_usage_exprs(), "last_active_month", *_support_exprs(), *_billing_exprs(),
        *(["_churn_date"] if with_label else []))
    out = staged.select(*staged.columns, *engagement_ratio_columns(), *trend_columns(),
                        recency_column(F.col(SNAP)))
    label = []
    if with_label:
        hit = ((F.col("_churn_date") > F.col(SNAP))
               & (F.col("_churn_date") <= F.date_add(F.col(SNAP), config.HORIZON_DAYS)))
        label = [F.when(hit, 1).otherwise(0).cast("int").alias("churned_90d")]
    return out.select("customer_id", SNAP, *FEATURE_COLUMNS, *label)


def feature_snapshot(tables: dict[str, DataFrame], snap: dt.date | str, with_label: bool = False) -> DataFrame:
    """The 40-feature table of every account alive at ``snap``."""
    return feature_snapshots(tables, [as_snapshot_date(snap)], with_label)


def _usage_exprs() -> list[F.Column]:
    def long_(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    def dbl(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)

    return [long_(c) for c in USAGE_LONG] + [dbl(c) for c in USAGE_DOUBLE]


def support_feature_columns() -> list[F.Column]:
    """Support features from per-account aggregates, with their defaults."""
    return _support_exprs()


def _support_exprs() -> list[F.Column]:
    seats = floor_at(F.col("seats_licensed").cast("double"), 1.0)
    t90 = F.coalesce(F.col("t90_tickets"), F.lit(0)).cast("bigint")
    return [
        t90.alias("t90_tickets"),
        F.coalesce(F.col("t90_high_sev"), F.lit(0)).cast("bigint").alias("t90_high_sev"),
        F.coalesce(F.col("t90_escalations"), F.lit(0)).cast("bigint").alias("t90_escalations"),
        F.coalesce(F.col("t90_avg_csat"), F.lit(4.0)).alias("t90_avg_csat"),
        F.coalesce(F.col("t90_avg_resolution_h"), F.lit(0.0)).alias("t90_avg_resolution_h"),
        F.coalesce(F.col("t365_tickets"), F.lit(0)).cast("bigint").alias("t365_tickets"),
        F.coalesce(F.col("t365_avg_csat"), F.lit(4.0)).alias("t365_avg_csat"),
        (t90 / seats).alias("tickets_per_seat_90d"),
    ]


def _billing_exprs() -> list[F.Column]:
    n = F.coalesce(F.col("p180_invoices"), F.lit(0)).cast("bigint")
    late = F.coalesce(F.col("p180_late"), F.lit(0)).cast("bigint")
    return [
        n.alias("p180_invoices"), late.alias("p180_late"),
        F.coalesce(F.col("p180_failed"), F.lit(0)).cast("bigint").alias("p180_failed"),
        F.coalesce(F.col("p180_avg_days_late"), F.lit(0.0)).alias("p180_avg_days_late"),
        F.coalesce(F.col("p180_max_days_late"), F.lit(0)).cast("int").alias("p180_max_days_late"),
        (late / F.greatest(n, F.lit(1)).cast("double")).alias("late_payment_rate_180d"),
    ]
