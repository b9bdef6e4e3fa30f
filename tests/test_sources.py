import datetime as dt

import pytest

from panelcast.sources import TableStore, read_csv_deliveries, read_csv_feed
from panelcast.sources.tables import MissingColumnsError, check_columns


def test_store_versions_and_idempotent_rewrite(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert not store.exists("t")
    store.write(spark.createDataFrame([(1,)], "x int"), "t")
    store.write(spark.createDataFrame([(2,)], "x int"), "t")
    assert store.versions("t") == [0, 1]
    assert [r.x for r in store.read("t").collect()] == [2]
    store.write(spark.createDataFrame([(3,)], "x int"), "t", version=1)
    assert store.versions("t") == [0, 1]
    assert [r.x for r in store.read("t").collect()] == [3]
    assert [r.x for r in store.read("t", 0).collect()] == [1]


def test_missing_columns_fail_before_reading_rows(spark):
    df = spark.createDataFrame([("a",)], "county string")
    with pytest.raises(MissingColumnsError):
        check_columns(df, "market_prices", ("county", "obs_date"))


def test_csv_binds_by_header_and_reads_missing_markers(spark, tmp_path):
    # Made-up rows: shuffled header, a quoted name with a newline, missing markers and junk.
    path = tmp_path / "feed.csv"
    path.write_text(
        'WeekofYear,WholeSale,Date,County,Commodity_Classification,Year_Week\n'
        '1,44.5,2024-12-30," Alpha",Dry_White_Maize,2025-01\n'
        '1,NA,2024-12-31,"Be\ta\n",Dry_White_Maize,2025-01\n'
        '1,N/A,2025-01-01,Gamma,NULL,2025-01\n'
        '1,"",not a date,Delta,None,2025-01\n'
        '1," 7 ",2025-01-02,NaN,Dry_White_Maize,2025-01\n'
    )
    rows = read_csv_feed(spark, str(path)).collect()
    got = [(r.county, r.obs_date, r.wholesale, r.commodity_class) for r in rows]
    assert got == [
        (" Alpha", dt.date(2024, 12, 30), "44.5", "Dry_White_Maize"),
        ("Be\ta\n", dt.date(2024, 12, 31), None, "Dry_White_Maize"),
        ("Gamma", dt.date(2025, 1, 1), None, None),
        ("Delta", None, None, None),
        (None, dt.date(2025, 1, 2), " 7 ", "Dry_White_Maize"),
    ]


def test_deliveries_keep_their_numbers_when_one_is_absent(spark, tmp_path):
    d2 = tmp_path / "d2.csv"
    d2.write_text("Commodity_Classification,County,Date,WholeSale\nWhite_Maize,A,2024-12-30,2\n")
    deliveries = read_csv_deliveries(spark, [(1, str(tmp_path / "absent.csv")), (7, str(d2))])
    assert [(r.delivery, r.wholesale) for r in deliveries.collect()] == [(7, "2")]
    assert read_csv_deliveries(spark, []).count() == 0


def test_every_csv_file_is_bound_by_its_own_header(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("County,Date,WholeSale,Commodity_Classification\nX,2024-01-01 08:30:00,40,Dry_White_Maize\n")
    (tmp_path / "b.csv").write_text('\ufeffDate,"Note\n, of two lines",County,Commodity_Classification,WholeSale\n2024-01-02,Z,Y,Dry_White_Maize,41\n', encoding="utf-8")
    (tmp_path / "empty.csv").write_text("")
    rows = sorted((r.county, r.obs_date.isoformat(), r.wholesale) for r in read_csv_feed(spark, str(tmp_path)).collect())
    assert rows == [("X", "2024-01-01", "40"), ("Y", "2024-01-02", "41")]
    (tmp_path / "c.csv").write_text("County,Date,Commodity_Classification\n")
    with pytest.raises(MissingColumnsError, match="WholeSale"):
        read_csv_feed(spark, str(tmp_path))
