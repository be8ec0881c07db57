"""The portfolio cube against exact counts."""

from __future__ import annotations

import pytest
from conftest import duck

#: Exact counts of one subset of slices; a null group is one of its own.
EXACT_SQL = """
with latest as (select customer_id, month_start, arg_max(logins, loaded_at) logins from usage_monthly group by all),
tiers as (select customer_id, arg_max(plan_id, (start_date, subscription_id)) plan_id from subscriptions group by all),
sliced as (select l.*, c.segment, c.state, p.tier from latest l left join customers c using (customer_id)
           left join tiers t using (customer_id) left join plans p on p.plan_id = t.plan_id)
select unnest(['month', 'quarter', 'year']) period_type,
       unnest([month_start, date_trunc('quarter', month_start), date_trunc('year', month_start)])::date period_start,
       segment, state, tier, customer_id, logins from sliced
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_group_is_close_to_the_exact_count(spark, data_root, folder):
    from retentia.plans.history import portfolio_cube_job
    con = duck(f"{data_root}/{folder}")
    con.execute(f"create table rows as {EXACT_SQL}")
    exact = {}
    for subset in ([], ["segment"], ["state"], ["tier"], ["segment", "state"], ["segment", "tier"], ["state", "tier"], ["segment", "state", "tier"]):
        keys = ", ".join(c if c in subset else f"null as {c}" for c in ("segment", "state", "tier"))
        for row in con.execute(f"select period_type, period_start, {keys}, count(distinct case when logins > 0 then customer_id end), sum(logins) "
                               f"from rows group by {', '.join(['period_type', 'period_start', *subset])}").fetchall():
            exact[(*row[:2], "+".join(subset) or "none", *row[2:5])] = row[5:]
    rows = [tuple(r) for r in portfolio_cube_job(spark, f"{data_root}/{folder}").collect()]
    got = {row[:6]: row[6:] for row in rows}
    assert len(got) == len(rows) and got.keys() == exact.keys()
    for key, (accounts, logins) in exact.items():
        assert got[key][1] == logins and abs(got[key][0] - accounts) <= (3 if accounts < 100 else 0.03 * accounts), key
