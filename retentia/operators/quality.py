"""Warehouse load checks: row counts, declared-rule violations and the load.

The declared rules are those of the warehouse DDL: NOT NULL columns, CHECK
enumerations, primary keys and references to customers and plans. Each table
is checked in one aggregate pass; key and reference checks first reduce the
rows to one per key, so an account that holds a large share of a fact table
costs one row in any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.schemas import SOURCE_SCHEMAS

COUNTED_TABLES = ("customers", "subscriptions", "usage_monthly", "support_tickets", "invoices", "churn_events")

NULLABLE = {
    "customers": ("industry", "acquisition_channel", "city", "state"),
    "subscriptions": ("end_date",),
    "support_tickets": ("category", "severity", "resolution_hours", "csat_score"),
    "churn_events": ("churn_reason",),
}
ALWAYS_NULLABLE = ("loaded_at",)

# Allowed values of the enumerated columns, in their listed spelling.
ENUMS = {
    ("subscriptions", "status"): ("Active", "Churned"),
    ("subscriptions", "billing_cycle"): ("Monthly", "Annual"),
    ("support_tickets", "severity"): ("Low", "Medium", "High", "Critical"),
    ("support_tickets", "category"): ("Billing", "Bug", "How-to", "Integration", "Performance",
                                      "Feature Request", "Outage"),
    ("invoices", "status"): ("Paid", "Paid Late", "Failed"),
}
# Enumerations the DDL checks (category is normalised on load but not checked).
CHECKED_ENUMS = (("subscriptions", "status"), ("subscriptions", "billing_cycle"),
                 ("support_tickets", "severity"), ("invoices", "status"))

PRIMARY_KEYS = {
    "plans": ("plan_id",),
    "customers": ("customer_id",),
    "subscriptions": ("subscription_id",),
    "usage_monthly": ("customer_id", "month_start"),
    "support_tickets": ("ticket_id",),
    "invoices": ("invoice_id",),
    "churn_events": ("customer_id",),
}

FOREIGN_KEYS = {
    "subscriptions": (("customer_id", "customers"), ("plan_id", "plans")),
    "usage_monthly": (("customer_id", "customers"),),
    "support_tickets": (("customer_id", "customers"),),
    "invoices": (("customer_id", "customers"),),
    "churn_events": (("customer_id", "customers"),),
}


def table_row_counts(tables: dict[str, DataFrame], names: tuple[str, ...] = COUNTED_TABLES) -> DataFrame:
    """Rows as stored (repeats included) per table."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in names]
    return reduce(DataFrame.unionByName, parts)


def not_null_columns(name: str) -> list[str]:
    skip = set(NULLABLE.get(name, ())) | set(ALWAYS_NULLABLE)
    return [f.name for f in SOURCE_SCHEMAS[name].fields if f.name not in skip]


def row_rules(name: str) -> list[tuple[str, F.Column]]:
    """(rule, broken) pairs checkable on a single row (NULLs and CHECKs)."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in not_null_columns(name)]
    for table, col in CHECKED_ENUMS:
        if table == name:
            rules.append((f"check:{col}", F.col(col).isNotNull() & ~F.col(col).isin(*ENUMS[(table, col)])))
    if name == "support_tickets":
        rules.append(("check:csat_score", F.col("csat_score").isNotNull() & ~F.col("csat_score").between(1, 5)))
        rules.append(("check:is_escalated", F.col("is_escalated").isNotNull() & ~F.col("is_escalated").isin(0, 1)))
    return rules


def _key_violations(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows whose key occurs more than once (all of them counted)."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))


def _reference_violations(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows whose ``col`` is not a key of ``parent`` (NULLs are not references)."""
    per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_col).alias(col)).distinct()
    missing = per_value.join(keys, col, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule) with at least one violating row."""
    parts = []
    for name in SOURCE_SCHEMAS:
        df = tables[name]
        rules = row_rules(name)
        counts = df.agg(*[F.count(F.when(broken, F.lit(1))).alias(rule) for rule, broken in rules])
        stack = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"`{rule}`").alias("violations"))
                                    for rule, _ in rules])).alias("r")
        parts.append(counts.select(stack).select(F.lit(name).alias("table_name"), "r.rule", "r.violations"))
        parts.append(_key_violations(df, PRIMARY_KEYS[name])
                     .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "violations"))
        for col, parent in FOREIGN_KEYS.get(name, ()):
            parent_col = PRIMARY_KEYS[parent][0]
            parts.append(_reference_violations(df, col, tables[parent], parent_col)
                         .select(F.lit(name).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"),
                                 "violations"))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("violations") > 0).select("table_name", "rule",
                                                     F.col("violations").cast("bigint"))


def normalise_enums(name: str, df: DataFrame) -> DataFrame:
    """Trim enumerated text and map it, ignoring case, to the listed spelling;
    values outside the list stay as they are (and are then quarantined)."""
    out = df
    for (table, col), allowed in ENUMS.items():
        if table != name:
            continue
        key = F.upper(F.trim(F.col(col)))
        mapped = None
        for value in allowed:
            cond = key == F.lit(value.upper())
            mapped = F.when(cond, F.lit(value)) if mapped is None else mapped.when(cond, F.lit(value))
        out = out.withColumn(col, mapped.otherwise(F.col(col)))
    return out


def deduplicate(name: str, df: DataFrame) -> DataFrame:
    """Exact repeats kept once; usage keeps the latest ``loaded_at`` per month."""
    out = df.dropDuplicates()
    if name == "usage_monthly":
        from retentia.sources.tables import latest_usage
        out = latest_usage(out)
    return out


def broken_rules(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``df`` plus ``_broken``: the array of rules the row breaks (NULLs,
    enumerations, unknown customer or plan)."""
    rules = row_rules(name)
    # Enumerations that are only normalised (category) are also checked on load.
    for (table, col), allowed in ENUMS.items():
        if table == name and (table, col) not in CHECKED_ENUMS:
            rules.append((f"check:{col}", F.col(col).isNotNull() & ~F.col(col).isin(*allowed)))
    out = df
    for col, parent in FOREIGN_KEYS.get(name, ()):
        parent_col = PRIMARY_KEYS[parent][0]
        keys = tables[parent].select(F.col(parent_col).alias(col)).distinct().withColumn(f"_has_{col}", F.lit(True))
        out = out.join(keys, col, "left")
        rules.append((f"foreign_key:{col}", F.col(col).isNotNull() & F.col(f"_has_{col}").isNull()))
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]), lambda r: r.isNotNull())
    return out.withColumn("_broken", broken).drop(*[f"_has_{c}" for c, _ in FOREIGN_KEYS.get(name, ())])
