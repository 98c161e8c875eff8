"""Edge cases of the series, calendar, horizon, split and interval rules, on
small frames built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions.calendar import week_label, with_holiday_flag, with_weekly_calendar
from demandcast.functions.status import canonical_text
from demandcast.operators import features as ft
from demandcast.operators import forest as rf
from demandcast.operators import series as sr
from demandcast.operators.split import holdout_size, with_holdout
from demandcast.sources.tables import HOLIDAY_CALENDAR, STATUS_SUMMARY

D = dt.date


def summary_frame(spark, rows):
    full = [(d, s, n, 1, "resumen_test.xlsx") for d, s, n in rows]
    return spark.createDataFrame(full, STATUS_SUMMARY)


WORKED = [
    (D(2024, 1, 1), "Entregado", 10), (D(2024, 1, 1), "Cancelado", 2),
    (D(2024, 1, 2), "Entregado", 6), (D(2024, 1, 2), "Entregado", 2),
    (D(2024, 1, 2), "Pendiente", 5), (D(2024, 1, 4), "Entregado", 9),
    (D(2024, 1, 8), "Entregado", 4), (D(2024, 1, 9), "Cancelado", 3),
    (D(2024, 1, 23), "Entregado", 7), (D(2024, 1, 23), "Cancelado", 1),
]


def by_date(df, *cols):
    return {r["date"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_worked_daily_series_and_averages(spark):
    series = sr.daily_series(summary_frame(spark, WORKED))
    ma = ft.with_moving_averages(series)
    got = {d: tuple(None if v is None else round(v, 4) if isinstance(v, float) else v for v in vals)
           for d, vals in by_date(ma, "total", "delivered", "cancelled", "total_ma_3",
                                  "total_ma_7", "cancelled_ma_3").items()}
    assert got == {
        D(2024, 1, 1): (12, 10, 2, 12.0, 12.0, 2.0),
        D(2024, 1, 2): (13, 8, None, 12.5, 12.5, 2.0),
        D(2024, 1, 4): (9, 9, None, 11.3333, 11.3333, 2.0),
        D(2024, 1, 8): (4, 4, None, 8.6667, 9.5, None),
        D(2024, 1, 9): (3, None, 3, 5.3333, 8.2, 3.0),
        D(2024, 1, 23): (8, 7, 1, 5.0, 8.1667, 2.0),
    }


def test_worked_weekly_series(spark):
    weekly = sr.weekly_series(summary_frame(spark, WORKED))
    assert by_date(weekly, "total", "delivered", "cancelled") == {
        D(2024, 1, 1): (12, 10, 2), D(2024, 1, 8): (21, 21, 0), D(2024, 1, 15): (3, 0, 3),
        D(2024, 1, 22): (0, 0, 0), D(2024, 1, 29): (8, 7, 1)}


def test_worked_horizons_and_holdout(spark):
    series = sr.daily_series(summary_frame(spark, WORKED))
    dates = ft.daily_horizon_dates(ft.last_dates(series)).agg(
        F.min("date"), F.max("date"), F.count("*")).first()
    assert tuple(dates) == (D(2024, 1, 24), D(2024, 7, 23), 182)
    weekly = sr.weekly_series(summary_frame(spark, WORKED))
    weeks = ft.weekly_horizon_dates(ft.last_dates(weekly)).agg(
        F.min("date"), F.max("date"), F.count("*")).first()
    assert tuple(weeks) == (D(2024, 2, 5), D(2024, 7, 29), 26)
    assert with_holdout(series).where("is_holdout").count() == 2


def test_status_map_is_exact(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("order_date", T.DateType()),
                           T.StructField("status", T.StringType())])
    day = D(2024, 3, 1)
    clean = spark.createDataFrame([(day, "ENTREGADO"), (day, "Entregado"), (day, "CANCELADO"),
                                   (day, " ENTREGADO"), (day, "PENDIENTE")], schema)
    row = sr.daily_series_from_orders(clean).first()
    assert (row["total"], row["delivered"], row["cancelled"]) == (3, 1, 1)


def test_missing_target_raises(spark):
    summary = summary_frame(spark, [(D(2024, 1, 1), "Entregado", 3)])
    with pytest.raises(sr.MissingTargetError, match="cancelled"):
        sr.require_targets(sr.summary_target_rows(summary))


def test_null_dates_are_dropped(spark):
    summary = summary_frame(spark, [(None, "Entregado", 3), (D(2024, 1, 1), "Entregado", 1)])
    assert sr.daily_series(summary).count() == 1
    assert sr.weekly_resample(summary).count() == 1


def test_week_spine_is_per_status(spark):
    summary = summary_frame(spark, [(D(2024, 1, 1), "A", 1), (D(2024, 1, 22), "B", 1)])
    assert sr.weekly_resample(summary).count() == 2
    assert sr.weekly_gap_fill(summary).count() == 0


def test_week_label_and_iso_week(spark):
    df = spark.createDataFrame([(D(2024, 12, 30),), (D(2024, 12, 31),), (D(2024, 1, 2),)], "date date")
    labels = [r[0] for r in df.select(week_label(F.col("date"))).collect()]
    assert labels == [D(2024, 12, 30), D(2025, 1, 6), D(2024, 1, 8)]
    holidays = spark.createDataFrame([], HOLIDAY_CALENDAR)
    row = with_weekly_calendar(df.limit(1), holidays).first()
    assert (row["year"], row["iso_week"], row["weekday"], row["is_weekend"]) == (2024, 1, 0, 0)


def test_duplicate_holiday_rows_do_not_multiply(spark):
    # Holiday names and kinds here are made up for the test.
    cal = spark.createDataFrame([
        (D(2024, 5, 1), "Dia A", "inamovible", None), (D(2024, 5, 1), "Dia A", "inamovible", None),
        (D(2024, 5, 1), "Dia B", "inamovible", None), (D(2024, 5, 2), "Dia C", "regional", "Norte")],
        HOLIDAY_CALENDAR)
    days = spark.createDataFrame([(D(2024, 5, 1),), (D(2024, 5, 2),)], "date date")
    flags = {r["date"]: r["is_holiday"] for r in with_holiday_flag(days, cal).collect()}
    assert flags == {D(2024, 5, 1): True, D(2024, 5, 2): False}


def test_month_end_clamp(spark):
    origins = spark.createDataFrame([(D(2023, 8, 31), 1)], "last_date date, n_dates long")
    assert ft.daily_horizon_dates(origins).agg(F.max("date")).first()[0] == D(2024, 2, 29)


def test_round_half_even_and_interval(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,)], "p double")
    assert [r[0] for r in df.select(rf.rounded(F.col("p"))).collect()] == [2, 4, 0]
    arr = spark.range(1).select(F.array(*[F.lit(float(i)) for i in range(100, 0, -1)]).alias("a"))
    lo, hi, mean = arr.select(rf.array_percentile(F.col("a"), 0.025),
                              rf.array_percentile(F.col("a"), 0.975), rf.array_mean(F.col("a"))).first()
    assert (round(lo, 6), round(hi, 6), mean) == (3.475, 97.525, 50.5)


def test_holdout_size_is_exact():
    assert [holdout_size(n) for n in (1, 5, 6, 10, 35, 36)] == [1, 1, 2, 2, 7, 8]


def test_holdout_is_stable_across_partitioning(spark):
    days = spark.range(400).select(F.date_add(F.lit(D(2022, 1, 1)), F.col("id").cast("int")).alias("date"))
    a = {r[0] for r in with_holdout(days).where("is_holdout").select("date").collect()}
    b = {r[0] for r in with_holdout(days.repartition(7)).where("is_holdout").select("date").collect()}
    assert a == b and len(a) == 80
    # Not simply the latest or earliest dates.
    assert min(a) < D(2022, 6, 1) and max(a) > D(2022, 10, 1)


@pytest.mark.parametrize("raw,canon", [
    ("Entregádo", "ENTREGADO"), (" ENTREGADO", "ENTREGADO"), ("\tentregado ", "ENTREGADO"),
    ("ＥＮＴＲＥＧＡＤＯ", "ENTREGADO"), ("En camino", "EN_CAMINO"), ("EN  CAMINO", "EN_CAMINO"),
    (None, None)])
def test_canonical_status(raw, canon):
    assert canonical_text(raw) == canon


def test_exact_percentiles_match_interpolation(spark):
    import numpy as np
    from demandcast.operators.quantiles import exact_percentiles
    rng = np.random.default_rng(7)
    # A made-up skewed set: group 1 holds most rows, group 3 a single row.
    rows = ([(1, float(v)) for v in rng.exponential(30, 5000)] + [(2, float(v)) for v in rng.normal(50, 5, 37)]
            + [(3, 4.0), (2, None)])
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "g", "v", [0.5, 0.9], ["p50", "p90"], 16).collect()}
    for g in (1, 2, 3):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        assert abs(got[g]["p50"] - np.percentile(vals, 50)) < 1e-9
        assert abs(got[g]["p90"] - np.percentile(vals, 90)) < 1e-9


def test_case_folded_status_map(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("order_date", T.DateType()),
                           T.StructField("status", T.StringType())])
    day = D(2024, 3, 1)
    clean = spark.createDataFrame([(day, "ENTREGADO"), (day, "Entregado"), (day, "cancelado")], schema)
    row = sr.daily_series_from_orders(clean, fold_case=True).first()
    assert (row["total"], row["delivered"], row["cancelled"]) == (3, 2, 1)


def test_summary_csv_and_workbook_folder(spark, tmp_path):
    from demandcast.sources.tables import read_summary_files, read_workbook_folder
    from tests.test_sources import HEADER, make_xlsx
    csv = tmp_path / "summary.csv"
    csv.write_text("date,status,orders,store_id,sheet\n2024-01-01,Entregado,3,7,a\n2024-01-02,,,7,a\n")
    rows = read_summary_files(spark, str(csv)).collect()
    assert rows[0]["date"] == D(2024, 1, 1) and rows[0]["orders"] == 3 and rows[1]["status"] is None
    folder = tmp_path / "uploads" / "suc_7"
    folder.mkdir(parents=True)
    (folder / "resumen.xlsx").write_bytes(make_xlsx([HEADER, [45292, "Entregado", 1]]))
    (folder / "notes.txt").write_text("not a workbook")
    files = read_workbook_folder(spark, str(tmp_path / "uploads"))
    assert files.count() == 1 and files.columns == ["path", "modified_at", "length", "content"]
