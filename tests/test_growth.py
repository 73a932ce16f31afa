"""What a job hands on grows with its rows, not with the number of tasks, files or joins."""

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from ecomstar import jobs
from ecomstar.functions.ids import long_id, with_short_ids
from ecomstar.operators import cleaning, inference, quality
from ecomstar.operators.membership import POSSIBLE, mark_possible
from ecomstar.plans import erasure, warehouse
from ecomstar.sources.tables import table_replace
from ecomstar.streaming.orders_per_day import orders_per_day, start_orders_per_day


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_micro_batch_writes_its_daily_counts_as_one_file(spark):
    run = tempfile.mkdtemp(prefix="ecomstar-days-")
    placed = F.lit(dt.datetime(2018, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(days=(F.col("id") % 40).cast("int"))
    orders = spark.range(400).select(F.col("id").cast("string").alias("order_id"), placed.alias("order_date"))
    orders.write.parquet(f"{run}/orders")
    stream = spark.readStream.schema(orders.schema).parquet(f"{run}/orders")
    start_orders_per_day(stream, f"{run}/increments", f"{run}/checkpoint").awaitTermination()
    assert [r.orders for r in orders_per_day(spark, f"{run}/increments").collect()] == [10] * 40
    for batch in glob.glob(f"{run}/increments/batch=*"):
        assert len(glob.glob(f"{batch}/part-*")) == 1


def test_addresses_are_shuffled_before_they_are_stacked(spark):
    users = spark.createDataFrame(
        [("u", 1, "b town", "sp", 2), ("u", 2, "a town", "sp", 1), ("u", 1, "b town", "sp", 5), ("v", None, None, "rj", 3)],
        "user_name string, customer_zip_code bigint, customer_city string, customer_state string, ingest_seq bigint",
    )
    cleaned = cleaning.clean_users(users)
    below = _plan(cleaned).split("Generate", 1)
    assert "Exchange" not in below[0] and below[1].count("Exchange") == 2
    assert {tuple(r)[0]: tuple(r)[1:] for r in cleaned.collect()}["u"] == ("2, 1", "A Town, B Town", "Sp")


def test_ids_are_joined_to_their_dimension_where_they_were_counted(spark):
    ids = ("UserID", "ProductID", "SellerID", "PaymentID", "FeedbackID")
    times = (*quality.DATE_KEY_COLUMNS, *quality.TIME_KEY_COLUMNS)
    fact = spark.range(3).select(*[F.concat(F.lit(c), "id").alias(c) for c in ids], *[F.col("id").alias(c) for c in times])
    dims = {dim: fact.where("id < 2").select(c) for c, dim in quality.ID_REFERENCES}
    found = quality.check_foreign_keys(fact, dims, spark.range(3).toDF("DateKey"), spark.range(2).toDF("TimeKey")).collect()
    assert {tuple(r) for r in found} == {(c, f"{c}2", 1) for c in ids} | {(c, "2", 1) for c in quality.TIME_KEY_COLUMNS}


def test_stored_tables_are_compressed_by_content(spark):
    ids = spark.range(20000).select(F.md5(F.col("id").cast("string")).alias("id"))
    name = f"growth_{dt.datetime.now():%H%M%S%f}"
    files = spark.table(table_replace(ids, name, "ids", tempfile.mkdtemp(prefix="ecomstar-ids-"))).inputFiles()
    assert all(".zstd." in file for file in files)


def test_nothing_is_parsed_in_columns_known_to_be_text(spark):
    lines = spark.createDataFrame([("12", "12"), ("x", "x"), ("NA", "NA")], "id string, amount string")
    report = {r.column_name: tuple(r)[1:] for r in inference.column_report(lines, overrides={"id": "string"}).collect()}
    assert report == {"id": ("string", 3, 1), "amount": ("bigint", 3, 2)}
    assert "RLIKE" not in _plan(inference.profile(lines, ["id"], texts=["id"]))


def test_short_ids_tell_all_ids_apart(spark):
    digits = "0123456789abcdef" * 2
    ids = [digits, digits.upper(), f"0_{digits}", f"ü{digits}", digits[1:], digits[:31] + "g", "", " ", "12", None]
    table = spark.createDataFrame([(i, i) for i in ids], "id string, short string")
    rows = with_short_ids(table, "short").select("id", "short", long_id("short").alias("back")).collect()
    assert [r.back for r in rows] == [r.id for r in rows] == ids
    assert len({r.short and bytes(r.short) for r in rows}) == len(ids)
    assert len(rows[0].short) == 17


def test_possible_rows_hold_all_ids_and_few_others(spark):
    ids = spark.range(0, 60000, 3).select(F.col("id").cast("string").alias("id"))
    table = spark.range(60000).select(F.col("id").cast("string").alias("buyer")).unionByName(spark.createDataFrame([(None,)], "buyer string"))
    marked = mark_possible(table, "buyer", ids)
    assert marked.count() == 60001
    assert marked.where(f"{POSSIBLE} AND CAST(buyer AS INT) % 3 = 0").count() == 20000
    assert marked.where(f"{POSSIBLE} AND CAST(buyer AS INT) % 3 > 0").count() < 4000
    assert not mark_possible(table, "buyer", ids.limit(0)).where(POSSIBLE).count()


def test_rows_of_other_buyers_are_not_shuffled_in_an_erasure(spark):
    table = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "z")], "buyer string, city string")
    rows = erasure.pseudonymised(table, spark.createDataFrame([("a", "p")], "id string, pseudonym string"), "buyer", ("city",))
    assert {tuple(r) for r in rows.collect()} == {("p", ""), ("b", "y"), (None, "z")}
    others = _plan(rows).split("Union", 1)[1].split("NOT coalesce", 1)
    assert len(others) == 2


def test_only_changed_orders_are_built_anew(spark, monkeypatch, data_root):
    built, clean = [], warehouse.clean_orders
    monkeypatch.setattr(warehouse, "clean_orders", lambda orders, feedback: built.append(orders.count()) or clean(orders, feedback))
    folder = f"{data_root}/sf0.01"
    jobs.warehouse_update(spark, folder)
    assert len(built) == 2 and built[1] < built[0] / 2
