"""Output directory for a job run's tables, exports, logs and settings."""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.runtime import BatchFunction, get_checkpoint_dir, union_by_name
from panelkit.sources import arrow_parts, files
from panelkit.sources.tables import write_delimited

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_WIDE_TABLE_COLUMNS = 100
ENTRIES_PER_GENERATION = 32


def parquet_writer(df: DataFrame, compact: bool = False) -> DataFrameWriter:
    """Return a Parquet writer that always writes the ``_SUCCESS`` marker used to detect complete output.

    ``compact`` enables zstd compression, trading write time for smaller files, which suits long-lived tables.
    """
    writer = df.write.format("parquet").option(_SUCCESS_MARKER_CONF, True)
    if compact:
        return writer.option("compression", "zstd")
    # Dictionary-encoding hundreds of columns more than doubles the write time and reduces size by only a sixth.
    return writer.option(
        "parquet.enable.dictionary", len(df.columns) <= _WIDE_TABLE_COLUMNS
    )


def _to_json(settings: object) -> str:
    return json.dumps(settings, indent=2, default=dataclasses.asdict) + "\n"


def _generate_unique_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


@dataclasses.dataclass(frozen=True)
class AppendOnlyLog:
    """An append-only table. Each entry is written to its own directory, so jobs can append concurrently.

    Entries are written to the current generation. Once it is full, all rows so far are compacted into one table,
    which starts the next generation. A read loads the latest compacted table and lists at most two generations,
    regardless of the log's size. No data is deleted.
    """

    spark: SparkSession
    path: str

    def append(self, rows: DataFrame, entry_id: str | None = None) -> None:
        """Append rows with a ``logged_at`` timestamp. Retries with the same ``entry_id`` are idempotent."""
        entry_id = entry_id or _generate_unique_name()
        written_generation = None
        entry_df = rows.withColumns(
            {"logged_at": F.current_timestamp(), "_entry": F.lit(entry_id)}
        )
        # If another job starts a new generation during the write, a later compaction could miss this entry, so retry.
        while written_generation != (generation := self._latest_pack()[0]):
            parquet_writer(entry_df).mode("overwrite").save(
                f"{self._folder(generation)}/{entry_id}"
            )
            written_generation = generation
        if (
            len(files.children(self.spark, self._folder(generation)))
            >= ENTRIES_PER_GENERATION
        ):
            parquet_writer(self._rows()).save(
                f"{self.path}/_packs/{generation + 1:08d}-{_generate_unique_name()}"
            )

    def read(self, without: str | None = None) -> DataFrame | None:
        """Return the rows of all committed entries except the entry ``without``, or None if there are none."""
        rows = self._rows(without)
        return None if rows is None else rows.drop("_entry")

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation:08d}" if generation else self.path

    def _latest_pack(self) -> tuple[int, str | None]:
        """Return the current generation and the path of the compacted table that started it, if any."""
        for name in reversed(files.children(self.spark, f"{self.path}/_packs")):
            if files.is_complete(
                self.spark, compacted_path := f"{self.path}/_packs/{name}"
            ):
                return int(name.partition("-")[0]), compacted_path
        return 0, None

    def _rows(self, without: str | None = None) -> DataFrame | None:
        generation, compacted_path = self._latest_pack()
        entry_paths = {
            name: f"{generation_dir}/{name}"
            for generation_dir in map(
                self._folder, range(max(generation - 1, 0), generation + 1)
            )
            for name in files.children(self.spark, generation_dir)
            if name != without
            and files.is_complete(self.spark, f"{generation_dir}/{name}")
        }
        dfs = [self.spark.read.parquet(*entry_paths.values())] if entry_paths else []
        if compacted_path:
            is_replaced = F.col("_entry").isin([*entry_paths, without]).eqNullSafe(True)
            dfs.append(self.spark.read.parquet(compacted_path).where(~is_replaced))
        return union_by_name(dfs) if dfs else None


def experiments_log(spark: SparkSession, path: str | None = None) -> AppendOnlyLog:
    """Return the shared log where experiments record their profit per budget."""
    return AppendOnlyLog(
        spark, path or f"{get_checkpoint_dir(spark)}/panelkit/experiments_log"
    )


@dataclasses.dataclass(frozen=True)
class Workspace:
    """A job's output directory. Existing outputs are overwritten only if they were written by a job."""

    spark: SparkSession
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, job: str, output_dir: str | None = None
    ) -> Workspace:
        """Open ``output_dir``, which lets a job resume, or default to a new path under the checkpoint directory."""
        if output_dir:
            return cls(spark, str(output_dir))
        return cls(spark, f"{get_checkpoint_dir(spark)}/panelkit/{job}").new_child()

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> Workspace:
        """Return a nested workspace for one stage of the job."""
        return Workspace(self.spark, self.path(name))

    def new_child(self) -> Workspace:
        """Return a nested workspace with a unique, timestamped name."""
        return self.child(_generate_unique_name())

    def log(self, name: str) -> AppendOnlyLog:
        """Return the append-only log ``name``."""
        return AppendOnlyLog(self.spark, self.path(name))

    def save(self, name: str, df: DataFrame, compact: bool = False) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        parquet_writer(df, compact).mode(self._claim(name)).save(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_batches(
        self, name: str, df: DataFrame, batch_fn: BatchFunction, schema: StructType
    ) -> DataFrame:
        """Save ``df.mapInArrow(batch_fn, schema)``, skipping Arrow-to-row conversion on a mounted file system."""
        path = self.path(name)
        mapped_df = df.mapInArrow(batch_fn, schema)
        if not arrow_parts.can_write(self.spark, path):
            return self.save(name, mapped_df)
        # Write an empty table first to apply the save mode and record the schema even if there are no rows.
        parquet_writer(mapped_df.limit(0)).option(_SUCCESS_MARKER_CONF, False).mode(
            self._claim(name)
        ).save(path)
        arrow_parts.append_part_files(df, batch_fn, path, self.root)
        files.mark_complete(self.spark, path)
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema(schema).parquet(path)

    def save_as_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and register it in the catalog as ``name``, replacing any existing external table.

        Only the catalog entry is dropped, and only after the new files are fully written. Managed tables are
        rejected because dropping one would also delete its data.
        """
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"The table {name} was not written by a job, so it is not replaced"
            )
        saved_df = self.save(name, df, compact=True)
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        catalog.createTable(
            name,
            files.qualify_path(self.spark, self.path(name)),
            "parquet",
            saved_df.schema,
        )
        return saved_df

    def export(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gzipped: bool = False,
    ) -> None:
        """Write delimited text with a header row. ``name`` ends in ``.csv``, ``.csv.gz`` or ``.tsv``.

        ``gzipped`` compresses the part files for any of these extensions. String partition values are URL-encoded
        because they become directory names, and some file systems reject certain characters.
        """
        string_columns = [
            column
            for column, dtype in df.dtypes
            if column in partition_by and dtype == "string"
        ]
        encoded_df = df.withColumns(
            {column: F.url_encode(column) for column in string_columns}
        )
        write_delimited(
            encoded_df,
            self.path(name),
            partition_by,
            mode=self._claim(name),
            gzipped=gzipped,
        )

    def export_json(self, name: str, df: DataFrame) -> None:
        """Write the DataFrame as JSON Lines."""
        df.write.json(self.path(name), mode=self._claim(name))

    def save_settings(self, name: str, settings: object) -> None:
        """Write settings, which may contain dataclasses, as JSON."""
        self._claim(name)
        files.write_text(self.spark, self.path(name), _to_json(settings))

    def pin_settings(self, name: str, settings: object) -> None:
        """Save the settings that logged results depend on, raising ``ValueError`` if different ones are stored."""
        path = self.path(name)
        existing_json = (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )
        if not existing_json:
            self.save_settings(name, settings)
        elif existing_json != _to_json(settings):
            raise ValueError(
                f"{self.root} holds results for other data or settings; use a new output folder"
            )

    def _claim(self, name: str) -> str:
        """Mark the output ``name`` as owned by a job and return the save mode to use for it."""
        marker_path = self.path(f"_outputs/{name}")
        if files.exists(self.spark, marker_path):
            return "overwrite"
        if files.exists(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} was not written by a job, so it is not replaced"
            )
        files.write_text(self.spark, marker_path, "")
        return "error"
