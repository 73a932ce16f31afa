"""CSV folders, CSV round trips and catalog tables on rows the tests build."""

import datetime as dt
import os
import tempfile
import uuid

from ecomstar.functions import parse_timestamp
from ecomstar.plans import loading
from ecomstar.sources import csv, tables


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="ecomstar-io-")


def test_csv_round_trip_keeps_awkward_text(spark):
    rows = [
        ("1", 'say "hi", then leave', "line one\nline two", "🦁 ✨", ""),
        ("2", None, "  padded  ", "a,b,c", "x"),
    ]
    df = spark.createDataFrame(rows, "id string, a string, b string, c string, d string")
    path = os.path.join(_fresh_dir(), "out.csv")
    csv.write_csv(df, path, ["d", "c", "b", "a", "id"])
    csv.write_csv(df, path, ["d", "c", "b", "a", "id"])
    back = csv.read_csv_text(spark, path)
    assert back.columns == ["d", "c", "b", "a", "id"]
    got = sorted(tuple(r) for r in back.collect())
    expected = sorted((d, c, b, a if a is not None else "", i) for i, a, b, c, d in rows)
    assert got == expected


def test_csv_scan_reads_only_csv_files_of_the_folder(spark):
    folder = _fresh_dir()
    with open(os.path.join(folder, "orders_a.csv"), "w") as f:
        f.write('order_id,status\n o1 ,NA\no2,"shipped, late"\no2,"shipped, late"\n')
    with open(os.path.join(folder, "orders_b.csv"), "w") as f:
        f.write("order_id,status\no3,\no4,DELIVERED\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("order_id,status\nx,y\n")
    os.makedirs(os.path.join(folder, "old"))
    with open(os.path.join(folder, "old", "orders_c.csv"), "w") as f:
        f.write("order_id,status\nz,z\n")
    df = csv.csv_scan(spark, folder)
    got = sorted((r.table_name, r.order_id, r.status) for r in df.collect())
    assert got == [
        ("orders_a", " o1 ", None),
        ("orders_a", "o2", "shipped, late"),
        ("orders_a", "o2", "shipped, late"),
        ("orders_b", "o3", None),
        ("orders_b", "o4", "DELIVERED"),
    ]
    assert set(csv.csv_tables(spark, folder)) == {"orders_a", "orders_b"}


def test_files_with_different_headers_are_tables_of_their_own(spark):
    folder = _fresh_dir()
    files = {
        "a b{1}": 'id,note,paid\n007,"two\nlines, ""quoted""",12\n008,NA,\n',
        "50%+x": "id,day,day,amount\n1,\"Nov 4, 2017 10:05:00\",x,1e400\n2,\"Feb 30, 2018 00:00:00\",y,2.5\n3,2018-01-02T03:04:05,,99999999999999999999\n",
        "empty": "id,v\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write(text)
    ns = "io_" + uuid.uuid4().hex[:8]
    for _ in range(2):  # a second load replaces the first
        report = loading.staging_folder_load(spark, folder, ns, os.path.join(folder, "db"), text_columns=["id"], layouts=["MMM d, yyyy HH:mm:ss"]).collect()
    assert {tuple(r) for r in report} == {
        ("a b{1}", "id", "string", 2, 0), ("a b{1}", "note", "string", 2, 1), ("a b{1}", "paid", "bigint", 2, 1),
        ("50%+x", "id", "string", 3, 0), ("50%+x", "day", "timestamp_ntz", 3, 1), ("50%+x", "day2", "string", 3, 1), ("50%+x", "amount", "double", 3, 0),
        ("empty", "id", "string", 0, 0), ("empty", "v", "string", 0, 0),
    }
    assert sorted(map(tuple, spark.table(f"{ns}.a_b_1_").collect())) == [("007", 'two\nlines, "quoted"', 12), ("008", "", 0)]
    days = [r.day for r in spark.table(f"{ns}.50__x").orderBy("id").collect()]
    assert days == [dt.datetime(2017, 11, 4, 10, 5), None, dt.datetime(2018, 1, 2, 3, 4, 5)]


def test_table_names_stay_apart():
    assert list(loading.table_names(["a-b", "A b", "a_b", "c"]).values()) == ["a_b", "A_b_", "a_b__", "c"]


def test_layouts_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where 02:30 was skipped that night
        row = spark.createDataFrame([("Mar 11, 2018 02:30:00",)], "v string").select(parse_timestamp("v", ["MMM d, yyyy HH:mm:ss"])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == dt.datetime(2018, 3, 11, 2, 30)


def test_replace_and_append_by_name(spark):
    ns = "io_" + uuid.uuid4().hex[:8]
    location = os.path.join(_fresh_dir(), "db")
    first = spark.createDataFrame([("o1", 1, 2.5)], "id string, n bigint, v double")
    name = tables.table_replace(first, ns, "t", location)
    tables.table_replace(first.union(first), ns, "t", location)
    assert spark.table(name).count() == 2
    extra = spark.createDataFrame([("7", "o9")], "n string, id string")
    tables.table_append(extra, name)
    tables.table_append(extra, name)
    got = sorted(tuple(r) for r in tables.table_scan(spark, name).collect())
    assert got == [("o1", 1, 2.5), ("o1", 1, 2.5), ("o9", 7, None), ("o9", 7, None)]


def test_rest_fetch_reports_every_failure_kind(spark):
    from ecomstar.sources.rest import rest_fetch

    # A made-up transport standing in for the catalogue API.
    def transport(url, timeout):
        name = url.rsplit("/", 1)[-1]
        if name == "down":
            raise OSError("connection refused")
        if name == "broken":
            return 502, "bad gateway"
        if name == "garbled":
            return 200, '[{"title": "cut'
        return 200, '[{"title": "ok"}]'

    endpoints = spark.createDataFrame([("books",), ("down",), ("broken",), ("garbled",)], "endpoint string")
    got = {r.endpoint: r for r in rest_fetch(endpoints, "https://api.example.invalid/v1/", transport).collect()}
    assert got["books"].status_code == 200 and got["books"].body == '[{"title": "ok"}]' and got["books"].error is None
    assert got["books"].url == "https://api.example.invalid/v1/books"
    assert got["down"].status_code is None and "refused" in got["down"].error
    assert got["broken"].status_code == 502 and got["broken"].body is None
    assert got["garbled"].body is None and got["garbled"].error.startswith("invalid JSON")
