"""Written outputs: readers see whole versions only, whatever stops or overlaps."""

from __future__ import annotations

import datetime as dt

import pytest
from retentia.plans.scoring import scored_customers_fixed
from retentia.schemas import USAGE_MONTHLY
from retentia.sources import sinks
from retentia.streaming import merge


def test_newest_complete_version_of_each_slice_is_read(spark, tmp_path):
    root = str(tmp_path / "table")
    assert sinks.complete_versions(spark, root) == {}
    first = sinks.write_version(spark.range(3), root, "a")
    sinks.write_version(spark.range(5), root, "b")
    sinks.write_version(spark.range(4), root, "a")
    spark.range(9).write.parquet(sinks.new_version(root))  # a run that stopped before it was listed
    paths = sinks.complete_versions(spark, root)
    assert {name: spark.read.parquet(path).count() for name, path in paths.items()} == {"a": 4, "b": 5}
    assert first.count() == 3  # rows handed out earlier stay readable


def _usage(spark, *rows):
    """(account, month, logins, hour of arrival) as usage rows."""
    return spark.createDataFrame(
        [(c, dt.date(2025, m, 1), logins, 1, 1, 1, 5, 0, dt.datetime(2025, 6, 1, hour)) for c, m, logins, hour in rows],
        USAGE_MONTHLY)


def test_stop_during_a_merge_loses_no_rows(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    merge.merge_into_store(spark, _usage(spark, (1, 1, 10, 1), (2, 1, 20, 1), (1, 2, 30, 1)), store)
    update = _usage(spark, (1, 1, 11, 2), (2, 1, 5, 0))
    values = lambda: sorted((r.customer_id, r.month_start.month, r.logins) for r in merge.read_store(spark, store).collect())

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(merge, "mark_complete", stop)
        with pytest.raises(RuntimeError):
            merge.merge_into_store(spark, update, store)
    assert values() == [(1, 1, 10), (1, 2, 30), (2, 1, 20)]
    merge.merge_into_store(spark, update, store)
    assert values() == [(1, 1, 11), (1, 2, 30), (2, 1, 20)]
