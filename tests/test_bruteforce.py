"""Jobs that fold status spellings (Unicode rules SQL engines lack) against a
brute-force computation in DuckDB and pandas on the same tables."""

import numpy as np
import pytest

from demandcast.functions.status import canonical_text
from demandcast.plans import events, orders, planning, repair
from tests.helpers import duck, rows_of

CLEAN = orders.CLEAN_ORDERS_SQL


def _compare(got, want, cols):
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w)
    assert g == w


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_status_normalization_report(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    want = con.execute("""
        SELECT 'order_facts' AS source, status AS raw_status, COUNT(*) AS rows FROM order_facts GROUP BY status
        UNION ALL
        SELECT 'order_events', status, COUNT(*) FROM order_events GROUP BY status""").df()
    want["canonical"] = [canonical_text(s) if isinstance(s, str) else None for s in want["raw_status"]]
    got = events.status_normalization_report(spark, base).toPandas()
    _compare(got, want, ["source", "raw_status", "canonical", "rows"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_status_mix_daily(spark, request, which):
    base = request.getfixturevalue(which)
    per = duck(base).execute(f"SELECT order_date AS date, status, COUNT(*) AS n FROM ({CLEAN}) GROUP BY ALL").df()
    per["canon"] = [canonical_text(s) if isinstance(s, str) else None for s in per["status"]]
    want = per.groupby(["date", "canon"], dropna=False)["n"].sum().reset_index()
    want["share"] = want["n"] / want.groupby("date")["n"].transform("sum")
    want = want.rename(columns={"canon": "status", "n": "n_orders"})
    got = orders.status_mix_daily(spark, base).toPandas()
    _compare(got, want, ["date", "status", "n_orders", "share"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_delivered_amount_daily(spark, request, which):
    base = request.getfixturevalue(which)
    rows = duck(base).execute(f"SELECT store_id, order_date AS date, status, amount FROM ({CLEAN})").df()
    rows = rows[[canonical_text(s) == "ENTREGADO" if isinstance(s, str) else False for s in rows["status"]]]
    grouped = rows.groupby(["store_id", "date"])
    want = grouped.agg(n_delivered=("status", "size"),
                       amount=("amount", lambda a: float(a[a >= 0].sum())),
                       n_negative=("amount", lambda a: int((a < 0).sum())),
                       n_missing=("amount", lambda a: int(a.isna().sum()))).reset_index()
    got = orders.delivered_amount_daily(spark, base).toPandas()
    _compare(got, want, ["store_id", "date", "n_delivered", "amount", "n_negative", "n_missing"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_delivery_duration_stats(spark, request, which):
    base = request.getfixturevalue(which)
    ev = duck(base).execute(events.EVENT_DEDUP_SQL).df()
    ev["canon"] = [canonical_text(s) for s in ev["status"]]
    created = ev[ev["canon"] == "CREADO"].sort_values(["event_ts", "store_id"]).groupby("order_id").first()
    delivered = ev[ev["canon"] == "ENTREGADO"].groupby("order_id")["event_ts"].min()
    both = created.join(delivered.rename("delivered_at"), how="inner")
    both["minutes"] = (both["delivered_at"] - both["event_ts"]).dt.total_seconds() / 60.0
    both = both[both["minutes"] >= 0]
    want = both.groupby("store_id")["minutes"].agg(
        n_orders="size", mean_minutes="mean",
        p50_minutes=lambda m: float(np.percentile(m, 50)),
        p90_minutes=lambda m: float(np.percentile(m, 90)), max_minutes="max").reset_index()
    got = events.delivery_duration_stats(spark, base).toPandas()
    _compare(got, want, ["store_id", "n_orders", "mean_minutes", "p50_minutes", "p90_minutes",
                         "max_minutes"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_event_order_reconciliation(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    facts = con.execute(f"SELECT order_id, status AS facts_status FROM ({orders.RANKED_ORDERS_SQL}) "
                        "WHERE rn = 1").df()
    ev = con.execute(f"SELECT order_id, status AS events_status FROM ({events.ORDER_STATUS_SQL})").df()
    both = facts.merge(ev, on="order_id", how="outer", indicator=True)

    def issue(row):
        if row["_merge"] == "right_only":
            return "missing_in_facts"
        if row["_merge"] == "left_only":
            return "missing_in_events"
        f = canonical_text(row["facts_status"]) if isinstance(row["facts_status"], str) else None
        e = canonical_text(row["events_status"]) if isinstance(row["events_status"], str) else None
        return "status_mismatch" if f is None or e is None or f != e else None

    both["issue"] = both.apply(issue, axis=1)
    want = both[both["issue"].notna()]
    got = events.event_order_reconciliation(spark, base).toPandas()
    _compare(got, want, ["order_id", "issue", "facts_status", "events_status"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(planning.open_orders_hourly, planning.OPEN_ORDERS_HOURLY_SQL),
                                     (repair.order_facts_repaired, repair.ORDER_FACTS_REPAIRED_SQL)])
def test_jobs_on_both_logs(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    con = duck(base)
    con.create_function("canonical", canonical_text, ["VARCHAR"], "VARCHAR", null_handling="special")
    want = con.execute(sql).df()
    assert len(want) > 100
    _compare(job(spark, base).toPandas(), want, list(want.columns))


def test_repair_keeps_clean_orders_and_quarantines_the_rest(spark, odd, tmp_path):
    repaired = repair.order_facts_repaired(spark, odd, str(tmp_path / "out"))
    clean = orders.clean_facts(spark, odd).select("order_id", "ordered_at")
    assert clean.exceptAll(repaired.select("order_id", "ordered_at")).count() == 0
    every = spark.read.parquet(str(tmp_path / "out"))
    quarantine = every.where("time_source IS NULL")
    assert quarantine.where("ordered_at IS NOT NULL").count() == 0
    assert every.count() == repaired.count() + quarantine.count() == every.select("order_id").distinct().count()


def test_open_orders_are_aggregated_one_at_a_time(spark, sf001):
    """No task holds a table of all its orders."""
    plan = planning.open_orders_hourly(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate(key=[order_id" in plan and "HashAggregate(keys=[order_id" not in plan
