"""Read a job's input tables from a single folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landloom.schema import MAP_TABLES, TABLE_SCHEMAS
from landloom.sources.bus_feeds import read_bus_feeds
from landloom.sources.census import read_census_sheet
from landloom.sources.layer_folders import read_layer_folders
from landloom.sources.plot_files import read_plot_files
from landloom.storage import Folder

DATASETS = {"train": "plots", "test": "new_plots"}

# Tables that can also be read in their raw source format: name -> (relative path, reader).
RAW_SOURCES = {
    "plot_lines": ("plot_files", read_plot_files),
    "census": ("census.csv", read_census_sheet),
    "bus_triples": ("bus_feeds", read_bus_feeds),
    **{name: (name, partial(read_layer_folders, table=name)) for name in MAP_TABLES},
}

# A Parquet file is read by one task per row group, and a row group may be this large.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Minimum on-disk size of plot or geometry data that justifies a separate task.
PLOT_BYTES_PER_TASK = 512 * 1024
SHAPE_BYTES_PER_TASK = 64 * 1024


class Tables:
    """Loads `tables[name]` from `<name>.parquet`, falling back to the raw source."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def _entry(self, name: str) -> str:
        parquet_path = f"{name}.parquet"
        if name in RAW_SOURCES and not self.folder.exists(parquet_path):
            raw_path, _ = RAW_SOURCES[name]
            return raw_path if self.folder.exists(raw_path) else parquet_path
        return parquet_path

    def _read(self, name: str) -> DataFrame:
        path = self.folder.path_of(self._entry(name))
        if path.endswith(".parquet"):
            return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        _, read_raw = RAW_SOURCES[name]
        return read_raw(self.spark, path)

    def version(self, *names: str) -> int | None:
        """Return a fingerprint that changes when the tables' files are added, removed or rewritten."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self.folder.path_of(self._entry(name)) for name in names])
        hash_expr = (
            "xxhash64(element_at(split(path, '/'), -1), length, modificationTime)"
        )
        return files.selectExpr(f"bit_xor({hash_expr})").first()[0]

    def spread(self, name: str) -> DataFrame:
        """Return the table, repartitioned if needed for expensive per-row operations.

        A table too small for its scan to use all cores is repartitioned by its key (the first
        column). Large tables, and those too small to split, keep their existing partitioning.
        """
        df = self[name]
        size_bytes = self.folder.size_of(self._entry(name))
        parallelism = self.spark.sparkContext.defaultParallelism
        bytes_per_task = (
            SHAPE_BYTES_PER_TASK if "wkt" in df.columns else PLOT_BYTES_PER_TASK
        )
        num_partitions = min(parallelism, size_bytes // bytes_per_task)
        if num_partitions < 2 or size_bytes > parallelism * ROW_GROUP_BYTES:
            return df
        return df.repartition(num_partitions, df.columns[0])

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # Process delivered files regardless of their age.
        reader = reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
        # The braces make the path a glob, which can match a single file as well as a folder.
        return reader.parquet(self.folder.path_of(f"{{{name}}}.parquet"))

    def all_plots(self, *columns: str, spread: bool = False) -> DataFrame:
        """Union labelled and unlabelled plots, with `dataset` set to 'train' or 'test'."""
        train_df, test_df = (
            (self.spread(name) if spread else self[name]).selectExpr(
                f"'{dataset}' AS dataset", "id", *columns
            )
            for dataset, name in DATASETS.items()
        )
        return train_df.union(test_df)
