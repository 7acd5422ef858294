"""Daily-run stages: lossless CSV, repeatable runs and loads that stop on a failed check."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.plans import zones
from ledgerline.plans.dimensions import month_dimension
from ledgerline.plans.facts import stockprices_from_rows
from ledgerline.sources.csv_zone import read_csv
from ledgerline.sources.landed import Landed


def test_csv_roundtrip_keeps_awkward_text(spark):
    # Made-up review text exercising quotes, commas, newlines, spaces, '-' and '=' and non-ASCII.
    rows = [("AAA", 1, 0, '5 Apr 2022 - "Lead", Ops', "4.0", ' a "calm",\nkind team ', "-= Überstunden ✓"),
            ("NA", 2, 1, None, None, "x\r\ny", None),
            ("BBB", 3, 2, "back\\slash", "", "  ", "tab\tend")]
    df = spark.createDataFrame(rows, "ticker string, page_no int, record_pos int, author_info string, "
                                     "rating string, pros string, cons string")
    root = os.path.join(tempfile.mkdtemp(prefix="ledgerline-csv-"), "reviews")
    zones.csv_roundtrip(spark, df, root)
    back = zones.csv_roundtrip(spark, df, root)          # a second version replaces the first
    assert zones.VersionedTable(spark, root).versions() == [1, 2]
    assert read_csv(spark, zones.VersionedTable(spark, root).latest_path(), df.schema).count() == len(rows)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert [tuple(None if v == "" else v for v in r) for r in got] == want


def test_daily_run_is_repeatable(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ledgerline-run-")
    first = sorted(tuple(r) for r in zones.daily_run(spark, sf0001, out).collect())
    snapshot = {t: sorted(map(tuple, zones.dataset(spark, out, "snapshots", t).read().collect()))
                for t in zones.TABLE_ORDER}
    second = sorted(tuple(r) for r in zones.daily_run(spark, sf0001, out).collect())
    assert first == second
    for t in zones.TABLE_ORDER:
        assert sorted(map(tuple, zones.dataset(spark, out, "snapshots", t).read().collect())) == snapshot[t]
    for name in zones.REPORT_ORDER:
        assert os.path.isdir(f"{out}/exports/{name}")


def test_load_stops_on_a_failed_check(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ledgerline-run-")
    zones.extract(spark, sf0001, out)
    zones.transform(spark, sf0001, out)
    zones.load(spark, out)
    before = {t: zones.warehouse_tables(spark, out)[t].count() for t in zones.TABLE_ORDER}
    curated_company = zones.dataset(spark, out, "curated", "company")
    company = curated_company.read()
    # Plant a repeated key in a new version of the curated company table.
    curated_company.commit(company.unionByName(company.limit(1)))
    with pytest.raises(zones.CheckFailed):
        zones.load(spark, out)
    after = {t: zones.warehouse_tables(spark, out)[t].count() for t in zones.TABLE_ORDER}
    assert after == before


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_transform_from_raw_zone_equals_builders(spark, request, folder):
    from ledgerline.plans.facts import Curated
    root = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="ledgerline-run-")
    zones.extract(spark, root, out)
    from_raw = zones.RawZoneCurated(spark, out).tables()
    direct = Curated(spark, root).tables()
    for name in zones.TABLE_ORDER:
        a, b = from_raw[name], direct[name]
        assert a.columns == b.columns
        assert a.count() == b.count(), name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_unreadable_price_dates_reach_the_rejected_rows(spark, sf0001):
    from ledgerline.plans.facts import rejected_fact_rows
    landing, out = (tempfile.mkdtemp(prefix="ledgerline-run-") for _ in range(2))
    for name in os.listdir(sf0001):
        if name != "price_feed.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(landing, name))
    # Some dates are made unreadable for the test.
    feed = spark.read.parquet(os.path.join(sf0001, "price_feed.parquet"))
    feed.withColumn("trade_date", F.when(F.col("volume") % 50 == 0, "unknown").otherwise(F.col("trade_date"))) \
        .write.parquet(os.path.join(landing, "price_feed.parquet"))
    zones.extract(spark, landing, out)
    curated = zones.RawZoneCurated(spark, out)
    want = rejected_fact_rows(spark, landing).where("fact = 'stockprices'").join(curated.company, "ticker", "left_semi")
    got = curated.rejected.where("fact = 'stockprices'").join(curated.company, "ticker", "left_semi")
    assert got.count() == want.count() > 0


def count_rows(spark, df):
    """``df`` with a counter of the rows that are computed for it."""
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    return df.mapInArrow(counted, df.schema), computed


def test_snapshot_computes_each_table_once(spark):
    rows = [(1, "a", 0.5), (1, "a", 0.5), (2, None, float("nan")), (None, None, None), (None, None, None)]
    df, computed = count_rows(spark, spark.createDataFrame(rows, "id int, name string, score double"))
    found = zones.snapshot_tables(spark, {"rows": df, "empty": df.limit(0)}, tempfile.mkdtemp(prefix="ledgerline-run-"))
    assert sorted(map(tuple, found.collect())) == [("empty", 0, True), ("rows", 5, True)]
    assert computed.value == len(rows)


def test_compare_rows_counts_repeats_and_nulls(spark):
    def table(*rows, columns="id int, name string"):
        return spark.createDataFrame(list(rows), columns)

    kept = table((1, "a"), (1, "a"), (2, None))
    assert zones.compare_rows(kept, table((2, None), (1, "a"), (1, "a"))) == (3, True)
    assert zones.compare_rows(kept, table((1, "a"), (2, None), (2, None))) == (3, False)
    assert zones.compare_rows(kept, table((1, "a"), (1, "a"))) == (2, False)
    assert zones.compare_rows(kept, table((1, "a"), (1, "a"), (2, None), (3, "b"))) == (4, False)
    assert zones.compare_rows(kept, table((1, "a"), columns="id bigint, name string")) == (1, False)


def test_extract_selects_price_rows_once(spark, sf0001, monkeypatch):
    # Some dates are made null or unreadable for the test, and every row comes twice.
    rows = zones.sector_price_rows(Landed(spark, sf0001), params.SECTOR)
    day = F.when(F.col("volume") % 50 == 0, "unknown").when(F.col("volume") % 50 != 1, F.col("trade_date"))
    odd = rows.unionByName(rows).withColumn("trade_date", day)
    counted, computed = count_rows(spark, odd)
    monkeypatch.setattr(zones, "sector_price_rows", lambda landed, sector: counted)
    out = tempfile.mkdtemp(prefix="ledgerline-run-")
    found = {r["dataset"]: r["rows"] for r in zones.extract(spark, sf0001, out).collect()}
    assert computed.value == odd.count()
    dated = odd.where(F.col("trade_date") != "unknown")
    assert found["prices"] == dated.where(F.col("trade_date") >= params.PRICE_START.isoformat()).count() > 0
    unreadable = zones.dataset(spark, out, "raw", zones.UNREADABLE_PRICES).latest_path()
    assert read_csv(spark, unreadable, odd.schema).count() == odd.count() - dated.count() > 0


def test_rejected_prices_come_from_one_pass(spark):
    # Made-up bars: one kept, one before the window, one after the calendar, one repeated without a date.
    days = ["2022-01-03", "2020-01-03", "2090-01-03", None, None, "soon"]
    bars = [("AAA", day, 1.0, 1.0, 1.0, 1.0, 1.0, 5) for day in days]
    feed, computed = count_rows(spark, spark.createDataFrame(
        bars, "ticker string, trade_date string, open double, high double, low double, close double, adj_close double, volume long"))
    company = spark.createDataFrame([("AAA", 1, "A")], "ticker string, ticker_id int, security string")
    rejected = stockprices_from_rows(feed, company, month_dimension(spark))[1]
    found = sorted(((r.raw_date, r.reason) for r in rejected.collect()), key=str)
    assert found == sorted([("2090-01-03", "outside_calendar"), (None, "unparseable_date"), (None, "unparseable_date"),
                            ("soon", "unparseable_date")], key=str)
    assert computed.value == len(bars)


def test_publish_computes_each_report_once(spark, sf0001, monkeypatch):
    out = tempfile.mkdtemp(prefix="ledgerline-run-")
    zones.extract(spark, sf0001, out)
    zones.transform(spark, sf0001, out)
    zones.load(spark, out)
    frames, computed = zones.report_frames, []

    def counted_frames(tables, as_of):
        counted = {name: count_rows(spark, report) for name, report in frames(tables, as_of).items()}
        computed.extend(total for _, total in counted.values())
        return {name: report for name, (report, _) in counted.items()}

    monkeypatch.setattr(zones, "report_frames", counted_frames)
    # No bar has the day the movers look at, so that report is empty.
    published = zones.publish(spark, out, "2013-01-01").collect()
    assert {r["report"] for r in published} == set(zones.REPORT_ORDER) - {"daily_movers"}
    assert sum(total.value for total in computed) == len(published)
    for name in zones.REPORT_ORDER:
        exported = spark.read.csv(zones.dataset(spark, out, "exports", name).latest_path(), header=True)
        assert exported.columns[0] == "row_no"
        assert exported.count() == sum(r["report"] == name for r in published)
