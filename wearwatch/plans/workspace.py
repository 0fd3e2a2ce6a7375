"""Per-session access to the input tables, the clean reading table and fitted detectors.

The clean table feeds almost every job. Within a session it is computed once and written to
the cluster's checkpoint folder (``spark.checkpoint.dir``), which cuts its lineage: later jobs
read the written table, and losing an executor never forces the deduplication to run again.
Without a checkpoint folder the clean table stays a lazy DataFrame.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators.evaluation import near_failure_labels
from wearwatch.operators.features import healthy_rows
from wearwatch.operators.gaussian import GaussianDetector, GaussianModel
from wearwatch.operators.lineage import cut_lineage
from wearwatch.operators.series import DEFAULT_LAYOUT, SeriesLayout
from wearwatch.sources.readings import CleanTable, clean_readings

PARTITION_READINGS = 200_000  # sorting so many takes about 200 MB of a task's memory

_REGISTRY: dict[tuple[str, str], "Workspace"] = {}


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    return spark.conf.get("spark.checkpoint.dir", None) or None


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and time of every input file: what a cached result was computed from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT,
                 materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._layout = layout
        self.materialize = materialize
        self.state: tuple = ()
        self._models: dict[tuple, GaussianModel] = {}
        self._frames: dict[tuple, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        key = (spark.sparkContext.applicationId, os.path.abspath(data_dir) if "://" not in data_dir else data_dir)
        ws, state = _REGISTRY.get(key), input_state(spark, data_dir)
        if ws is None or ws.spark is not spark or ws.state != state:
            ws = _REGISTRY[key] = cls(spark, data_dir)
            ws.state = state
        return ws

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    @cached_property
    def partitions(self) -> int:
        """Partitions in which the readings are sorted. They become more, not larger, as the feed grows."""
        return max(self.spark.sparkContext.defaultParallelism, -(-self.table("readings").count() // PARTITION_READINGS))

    @cached_property
    def layout(self) -> SeriesLayout:
        return self._layout if self._layout.partitions else replace(self._layout, partitions=self.partitions)

    @cached_property
    def merged(self) -> CleanTable | None:
        """The feed merged into a table that later batches can be merged into, with its quarantine."""
        if (root := checkpoint_root(self.spark)) is None:
            return None
        table = CleanTable(f"{root.rstrip('/')}/wearwatch-merged-{uuid.uuid4().hex}")
        table.merge(self.spark, self.table("readings"))
        return table

    @cached_property
    def clean(self) -> DataFrame:
        """The clean readings, partitioned by fleet and split. They come from the merged table where a job
        keeps one, else straight from the feed; the rows are the same."""
        table = self.__dict__.get("merged")
        df = table.clean(self.spark) if table else clean_readings(self.table("readings"), self.partitions)
        root = checkpoint_root(self.spark) if self.materialize else None
        if root is None:
            return df
        path = f"{root.rstrip('/')}/wearwatch-clean-{uuid.uuid4().hex}"
        df.write.partitionBy("fd_id", "split").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def merged_clean(self) -> DataFrame:
        """The clean readings, with the merged table made first."""
        self.merged
        return self.clean

    @property
    def train(self) -> DataFrame:
        return self.clean.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.clean.where(F.col("split") == "test")

    def healthy(self, tail_cycles: int = 30) -> DataFrame:
        """Healthy training rows; written once per session to the checkpoint folder, since
        statistics, calibration, windows and profiles all read them."""
        key = ("healthy", tail_cycles)
        if key not in self._frames:
            self._frames[key] = cut_lineage(healthy_rows(self.train, tail_cycles))
        return self._frames[key]

    @property
    def labels(self) -> DataFrame:
        return near_failure_labels(self.table("rul_truth"))

    def detector(self, smoothing: int = 1, tail_cycles: int = 30, percentile: float = 99.0) -> GaussianModel:
        """The Gaussian detector fitted on this workspace's training rows (memoised): sensor
        selection on all training rows, statistics on healthy rows, and the threshold as the
        ``percentile`` of healthy scores smoothed over ``smoothing`` readings."""
        key = (smoothing, tail_cycles, percentile)
        if key not in self._models:
            base = self._base(tail_cycles).with_smoothing(smoothing)
            self._models[key] = base.calibrate(self.healthy(tail_cycles), percentile)
        return self._models[key]

    def _base(self, tail_cycles: int) -> GaussianModel:
        """Sensor selection and statistics, which do not depend on smoothing or percentile."""
        key = ("base", tail_cycles)
        if key not in self._models:
            det = GaussianDetector(tail_cycles=tail_cycles, layout=self.layout)
            selection = self._selection()
            self._models[key] = det.fit_statistics(self.healthy(tail_cycles), selection)
        return self._models[key]

    def _selection(self):
        if not hasattr(self, "_sel"):
            self._sel = GaussianDetector(layout=self.layout).select_sensors(self.train)
        return self._sel
