from pyspark.sql import functions as F

from wearwatch.operators.features import add_deltas
from wearwatch.plans import workspace
from wearwatch.plans.features import clean_readings
from wearwatch.plans.training import shuffled_order
from wearwatch.schema import READINGS_SCHEMA


def test_replaced_input_gives_new_results(spark, data_root, tmp_path):
    readings = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")
    path = str(tmp_path / "readings.parquet")
    readings.where("fd_id = 1").write.parquet(path)
    before = clean_readings(spark, str(tmp_path)).count()
    readings.where("fd_id < 3").write.mode("overwrite").parquet(path)
    assert clean_readings(spark, str(tmp_path)).count() > before


def test_more_windows_never_reorder_the_others(spark):
    def order(n):
        windows = spark.range(n).select(F.lit(1).alias("fd_id"), F.col("id").alias("unit"), F.lit(30).cast("long").alias("end_cycle"))
        rows = shuffled_order(windows, 1, batch_size=1).orderBy("batch").collect()
        return [r.unit for r in rows if r.unit < 40]

    assert order(40) == order(4000)


def long_feed(spark, folder):
    """A workspace over 4,000 readings of 200 units."""
    number = F.col("id")
    known = {"unit": number % 200, "cycle": F.floor(number / 200) + 1, "fd_id": F.lit(1), "split": F.lit("train"),
             "ingested_at": F.timestamp_seconds(number)}
    columns = [known.get(f.name, number).cast(f.dataType).alias(f.name) for f in READINGS_SCHEMA]
    spark.range(4000).select(*columns).write.parquet(f"{folder}/readings.parquet")
    return workspace.Workspace(spark, str(folder), materialize=False)


def test_a_longer_feed_is_cleaned_in_more_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "PARTITION_READINGS", 100)
    clean = long_feed(spark, tmp_path).clean
    assert clean.count() == 4000 and clean.rdd.getNumPartitions() == 40


def test_series_of_a_longer_feed_lie_in_more_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "PARTITION_READINGS", 100)
    ws = long_feed(spark, tmp_path)
    changes = add_deltas(ws.clean, ["sensor_1"], ws.layout)
    assert changes.where("d_sensor_1 = 200").count() == 3800 and changes.rdd.getNumPartitions() == 40
