"""Feature and scoring jobs: from the raw tables to the scored account table.

Each ``*_job``/``*_report`` function takes a session and the folder holding the
warehouse tables and returns a DataFrame. The fixed-coefficient scorer stands
in for the trained model wherever a result must be exactly reproducible.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config
from retentia.operators import audit, features, scoring
from retentia.session import cut_lineage, small_tasks
from retentia.sources.sinks import output_table, write_slices, write_version
from retentia.schemas import FEATURE_COLUMNS
from retentia.sources.tables import latest_usage, load_warehouse, unique_invoices, unique_tickets


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """All last days of a month from ``first`` to ``last``."""
    days = (first + dt.timedelta(days=n) for n in range((last - first).days + 1))
    return [day for day in days if (day + dt.timedelta(days=1)).day == 1]


def alive_accounts_job(spark: SparkSession, warehouse_dir: str, snaps: tuple[dt.date, ...] = (
        config.TRAIN_DATE, config.VALID_DATE, config.SCORE_DATE)) -> DataFrame:
    """Accounts alive at each of ``snaps`` with their chosen subscription and attributes."""
    return features.alive_accounts_at(load_warehouse(spark, warehouse_dir), list(snaps))


def contract_features_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Contract features of the accounts alive at ``snap``."""
    t = load_warehouse(spark, warehouse_dir)
    return features.contract_features(features.alive_accounts(t, snap), snap)


def usage_window_features_job(spark: SparkSession, warehouse_dir: str,
                              snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Usage sums and means over the 92/92/31-day windows per alive account."""
    t = load_warehouse(spark, warehouse_dir)
    return features.usage_window_features(features.alive_accounts(t, snap), t["usage_monthly"], snap)


def _usage_with_contract(spark: SparkSession, warehouse_dir: str, snap: dt.date) -> DataFrame:
    t = load_warehouse(spark, warehouse_dir)
    alive = features.alive_accounts(t, snap)
    usage = features.usage_window_features(alive, t["usage_monthly"], snap)
    return alive.select("customer_id", "seats_licensed", "features_available").join(usage, "customer_id")


def engagement_ratios_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Seat utilisation, feature adoption, logins per seat and active-day rate."""
    return _usage_with_contract(spark, warehouse_dir, snap).select(
        "customer_id", *features.engagement_ratio_columns())


def usage_trends_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Login and active-seat trends, last three months against the three before."""
    return _usage_with_contract(spark, warehouse_dir, snap).select("customer_id", *features.trend_columns())


def activity_recency_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Months since each alive account last logged in (99 if never)."""
    snap = features.as_snapshot_date(snap)
    t = load_warehouse(spark, warehouse_dir)
    alive = features.alive_accounts(t, snap).select("customer_id")
    usage = features.usage_aggregates(t["usage_monthly"], snap).select("customer_id", "last_active_month")
    return alive.join(usage, "customer_id", "left").select("customer_id", features.recency_column(snap))


def support_window_features_job(spark: SparkSession, warehouse_dir: str,
                                snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Ticket features over the last 90 and 365 days per alive account."""
    t = load_warehouse(spark, warehouse_dir)
    return features.support_window_features(features.alive_accounts(t, snap), t["support_tickets"], snap)


def billing_window_features_job(spark: SparkSession, warehouse_dir: str,
                                snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Invoice features over the last 180 days per alive account."""
    t = load_warehouse(spark, warehouse_dir)
    return features.billing_window_features(features.alive_accounts(t, snap), t["invoices"], snap)


def trailing_window_aggregate_job(spark: SparkSession, warehouse_dir: str,
                                  snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """The generic trailing-window aggregate applied to each fact table: ticket
    counts and mean CSAT over 90 days, invoice counts and lateness over 180
    days and logins over 92 days, for every alive account (0 when empty)."""
    t = load_warehouse(spark, warehouse_dir)
    keys = features.alive_accounts(t, snap).select("customer_id")
    tickets = features.trailing_window_agg(
        unique_tickets(t["support_tickets"]), "created_at", snap, 90, "customer_id",
        {"tickets": F.count(F.lit(1)), "avg_csat": F.avg(F.col("csat_score").cast("double"))},
        "t90_", {"avg_csat": 4.0}, keys)
    invoices = features.trailing_window_agg(
        unique_invoices(t["invoices"]), "invoice_date", snap, 180, "customer_id",
        {"invoices": F.count(F.lit(1)), "max_days_late": F.max("days_late")}, "p180_", None, keys)
    usage = features.trailing_window_agg(
        latest_usage(t["usage_monthly"]), "month_start", snap, 92, "customer_id",
        {"logins": F.sum("logins")}, "u3m_", None, keys)
    return tickets.join(invoices, "customer_id").join(usage, "customer_id")


def churn_label_job(spark: SparkSession, warehouse_dir: str,
                    snaps: tuple[dt.date, ...] = (config.TRAIN_DATE, config.VALID_DATE)) -> DataFrame:
    """90-day churn label of every account alive at each of ``snaps``."""
    t = load_warehouse(spark, warehouse_dir)
    labels = [features.churn_label(features.alive_accounts(t, snap), t["churn_events"], snap) for snap in snaps]
    return reduce(DataFrame.unionAll, labels)


def feature_snapshot_job(spark: SparkSession, warehouse_dir: str, snap: dt.date | str = config.SCORE_DATE,
                         with_label: bool = True) -> DataFrame:
    """Build the feature snapshot at ``snap``, write it as that date's slice
    of the snapshot table and return the written rows."""
    snap = features.as_snapshot_date(snap)
    t = load_warehouse(spark, warehouse_dir)
    root = output_table(spark, "feature_snapshots/" + ("labelled" if with_label else "unlabelled"), warehouse_dir)
    written = write_version(features.feature_snapshot(t, snap, with_label), root, snap.isoformat())
    label = ["churned_90d"] if with_label else []
    return written.select("customer_id", "snapshot_date", *FEATURE_COLUMNS, *label)


SNAPSHOTS = (("train", config.TRAIN_DATE, True), ("valid", config.VALID_DATE, True),
             ("score", config.SCORE_DATE, False))


def snapshot_panel_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Write the train, valid and score snapshots and report each one's
    size and churn rate."""
    t = load_warehouse(spark, warehouse_dir)
    # One pass over the facts for all three dates, materialised once.
    panel = cut_lineage(features.feature_snapshots(t, [snap for _, snap, _ in SNAPSHOTS], True), "panel")
    reports = []
    for name, snap, labelled in SNAPSHOTS:
        snapshot = panel.where(F.col("snapshot_date") == F.lit(snap))
        snapshot = snapshot if labelled else snapshot.drop("churned_90d")
        written = write_version(snapshot, output_table(spark, "snapshot_panel", warehouse_dir), name)
        rate = F.avg(F.col("churned_90d").cast("double")) if labelled else F.lit(None).cast("double")
        reports.append(written.agg(F.count(F.lit(1)).alias("accounts"), rate.alias("churn_rate"))
                       .select(F.lit(name).alias("snapshot_name"), F.lit(snap).alias("snapshot_date"),
                               "accounts", "churn_rate"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def snapshot_panel_history_job(spark: SparkSession, warehouse_dir: str, first: dt.date = dt.date(2023, 6, 30),
                               last: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Write the labelled snapshots of every month end, a slice for each, and return their rows.

    The default dates are those with a year of facts before them and 90 days of
    known churn after them.
    """
    dates = month_ends(first, last)
    panel = features.feature_snapshots(load_warehouse(spark, warehouse_dir), dates, True)
    with small_tasks(spark):
        return write_slices(panel, output_table(spark, "snapshot_history", warehouse_dir), "snapshot_date", dates)


def train_snapshot(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return features.feature_snapshot(load_warehouse(spark, warehouse_dir), config.TRAIN_DATE, True)


def healthy_reference_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Healthy value of each reason driver from the training snapshot."""
    return scoring.healthy_reference(cut_lineage(train_snapshot(spark, warehouse_dir), "train_snapshot"))


def _fixed_inputs(spark: SparkSession, warehouse_dir: str, snap: dt.date):
    # Both snapshots feed several branches of the plan, so each is built once
    # and read back from the checkpoint folder.
    # Both snapshots come from one pass over the fact tables.
    t = load_warehouse(spark, warehouse_dir)
    snap = features.as_snapshot_date(snap)
    both = cut_lineage(features.feature_snapshots(t, [config.TRAIN_DATE, snap], True), "snapshots")
    train = both.where(F.col("snapshot_date") == F.lit(config.TRAIN_DATE))
    healthy = cut_lineage(scoring.healthy_reference(train), "healthy_reference")
    snapshot = both.where(F.col("snapshot_date") == F.lit(snap)).drop("churned_90d")
    return snapshot, healthy


def counterfactual_contributions_job(spark: SparkSession, warehouse_dir: str,
                                     snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Per account and driver, the drop in fixed-scorer probability when that
    driver alone is moved to its healthy value."""
    snapshot, healthy = _fixed_inputs(spark, warehouse_dir, snap)
    return (scoring.fixed_contributions(snapshot, healthy)
            .select("customer_id", F.explode("contributions").alias("c"))
            .select("customer_id", "c.driver", "c.contribution"))


def _explanations(spark: SparkSession, warehouse_dir: str, snap: dt.date) -> DataFrame:
    snapshot, healthy = _fixed_inputs(spark, warehouse_dir, snap)
    return scoring.explain(scoring.fixed_contributions(snapshot, healthy))


def price_sensitivity_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Share of each account's explainable risk from price and payment drivers."""
    return _explanations(spark, warehouse_dir, snap).select("customer_id", "price_sensitivity")


def top_reasons_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """Up to three labelled churn reasons per account and the primary one."""
    return _explanations(spark, warehouse_dir, snap).select("customer_id", "reasons", "primary_reason")


def scored_customers_fixed(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """The 27-column scored table at ``snap`` under the fixed scorer."""
    snapshot, healthy = _fixed_inputs(spark, warehouse_dir, snap)
    scored = scoring.score_and_explain_fixed(snapshot, healthy, features.as_snapshot_date(snap))
    # Reports read the scored table several times (totals, ranks, pages):
    # it is computed once and read back.
    return cut_lineage(scored, "scored_customers")


def score_table_assembly_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.SCORE_DATE) -> DataFrame:
    """The scored table at ``snap`` with ticket counts of at most five digits."""
    return scoring.narrow_tickets(scored_customers_fixed(spark, warehouse_dir, snap))


def late_arrival_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.VALID_DATE,
                     cutoff: dt.datetime = dt.datetime(2026, 1, 8)) -> DataFrame:
    """Scores at ``snap`` from the facts loaded before ``cutoff``, beside those from all facts known by now.

    Also writes how many accounts changed their band and the total change of
    revenue at risk.
    """
    tables = load_warehouse(spark, warehouse_dir)

    def scores(facts: dict[str, DataFrame], name: str) -> DataFrame:
        probabilities = cut_lineage(scoring.fixed_scorer(features.feature_snapshot(facts, snap)), name)
        unexplained = dict.fromkeys(("price_sensitivity", "reasons", "primary_reason"), F.lit(None))
        return probabilities.select("customer_id", "p").join(
            scoring.assemble_scored(probabilities.withColumns(unexplained), snap), "customer_id")

    changes = cut_lineage(audit.score_changes(
        scores(audit.arrived_before(tables, cutoff), "known-scores"), scores(tables, "complete-scores")), "late-arrivals")
    moved = ~F.col("risk_band_known").eqNullSafe(F.col("risk_band_complete"))
    summary = changes.agg(F.count_if(moved).alias("changed_band"),
                          F.sum(F.col("revenue_at_risk_complete") - F.col("revenue_at_risk_known")).alias("revenue_at_risk_change"))
    write_version(summary, output_table(spark, "late_arrivals", warehouse_dir), str(snap))
    return changes


def reason_audit_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.VALID_DATE) -> DataFrame:
    """Reasons predicted at ``snap`` against those recorded for the accounts that then left."""
    churn = load_warehouse(spark, warehouse_dir)["churn_events"]
    return audit.reason_audit(scored_customers_fixed(spark, warehouse_dir, snap), churn, snap)


def healthy_reference_approx_job(spark: SparkSession, warehouse_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate healthy values for very large account bases: one
    mergeable quantile sketch per driver (rank error about 1/accuracy of n),
    computed in a single aggregate pass over the training snapshot."""
    t = load_warehouse(spark, warehouse_dir)
    train = features.feature_snapshot(t, config.TRAIN_DATE, True)
    sketches = train.agg(*[
        F.percentile_approx(F.col(name).cast("double"), q, accuracy).alias(name)
        for name, q, _, _ in config.DRIVERS])
    return sketches.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("driver"), F.lit(float(q)).alias("quantile"), F.col(name).alias("healthy_value"))
        for name, q, _, _ in config.DRIVERS])).alias("h")).select("h.*")
