"""Output tables with atomic commits, so readers never see a partial write."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellcast.functions.dates import UNDATED
from wellcast.operators.revisions import get_latest_rows
from wellcast.operators.skew import broadcast_if_small, anti_join
from wellcast.session import limit_codegen_method_size
from wellcast.sources.documents import (
    PublishedDocument,
    absolute_path,
    get_directory_size,
    list_directory,
)

MAX_FOLDERS_PER_PERIOD = 32

# A period is compacted once its change files exceed this fraction of its base data size.
MAX_CHANGED_SHARE = 0.25

Check = Callable[[DataFrame], None] | None

# Make CSV round trips lossless: keep whitespace and line breaks, and don't read "" as null.
_CSV = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "csv": {**_CSV, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
}
_READ_OPTIONS = {"csv": {**_CSV, "multiLine": True, "nullValue": "\0"}}


@dataclass
class _Manifest:
    """Table metadata: the data folders of each period and the last committed micro-batch.

    Rows in ``changes`` override base rows with the same ``keys``. ``replaced_in`` is the version
    of the last full overwrite, and ``arrived`` lists the folders that this version added through
    a full overwrite or an append.
    """

    version: int = 0
    file_format: str = "parquet"
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int = -1
    changes: dict[str, list[str]] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    replaced_in: int = 0
    arrived: list[str] = field(default_factory=list)


class PublishedTable:
    """A table made of plain Spark output folders and a manifest that tracks the current ones.

    Spark's overwrite mode deletes the old files first, so a failed run leaves nothing to read.
    Here, every write goes to a new folder and is committed by publishing the manifest.
    Files are never deleted; see :meth:`superseded_folders`.

    ``period`` is a date expression, such as a row's month. If given, the table is partitioned by
    period and writes touch only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str, period: Column | None = None):
        self.spark = spark
        self.path = absolute_path(spark, path)
        self._period = (
            None
            if period is None
            else F.coalesce(period.cast("string"), F.lit(UNDATED))
        )
        self._document = PublishedDocument(spark, f"{path}/_manifest")
        self._manifest = _Manifest(**(self._document.read() or {}))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest.version > 0

    def replaced_in(self) -> int:
        """Return the version of the last full overwrite, or 0 if there has been none."""
        return self._manifest.replaced_in

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed."""
        return batch_id <= self._manifest.last_batch

    def folders(self, periods: Collection[str] | None = None) -> list[str]:
        """Return the current base folders, then change folders, for ``periods`` (default: all)."""
        manifest = self._manifest
        return self._paths(manifest.folders, periods) + self._paths(
            manifest.changes, periods
        )

    def superseded_folders(self) -> list[str]:
        """Return unreferenced folders, which are safe to delete once no reader or writer uses them."""
        in_use = {
            path.removeprefix(f"{self.path}/").split("/")[0] for path in self.folders()
        }
        data_folders = (
            name
            for name in list_directory(self.spark, self.path)
            if name.startswith("write-")
        )
        return [f"{self.path}/{name}" for name in data_folders if name not in in_use]

    def periods(self) -> list[str]:
        """Return the periods that have stored data."""
        return list(self._manifest.folders)

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct periods in ``rows``. Calendar periods are few enough to collect."""
        if self._period is None:
            return [UNDATED]
        return [row[0] for row in rows.select(self._period).distinct().collect()]

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of ``periods`` (default: all). Later writes don't affect the result."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        schema = StructType.fromJson(self._manifest.schema)
        base_df = self._load(self._paths(self._manifest.folders, periods), schema)
        if not (change_paths := self._paths(self._manifest.changes, periods)):
            return base_df
        keys = self._manifest.keys
        change_schema = (
            StructType(list(schema))
            .add("_version", "long")
            .add("_is_deleted", "boolean")
        )
        changes_df = self._load(change_paths, change_schema)
        unchanged_df = anti_join(base_df, changes_df, keys)
        if any(len(names) > 1 for names in self._manifest.changes.values()):
            changes_df = get_latest_rows(changes_df, keys, ["_version"])
        return (
            changes_df.filter(~F.col("_is_deleted"))
            .select(schema.names)
            .unionByName(unchanged_df)
        )

    def read_keys(
        self,
        lookup_df: DataFrame,
        keys: list[str],
        periods: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the stored rows whose keys appear in the materialized ``lookup_df``.

        Pass ``periods``, if known, to avoid an extra scan of ``lookup_df``.
        """
        stored_df = self.read(
            self.periods_of(lookup_df) if periods is None else periods
        )
        return stored_df.join(
            broadcast_if_small(lookup_df.select(keys)), keys, "left_semi"
        )

    def arrivals(self, versions: Collection[int]) -> DataFrame:
        """Return rows loaded or appended in ``versions``, except before the last full overwrite."""
        manifests = [
            self._document.read(version)
            for version in versions
            if version >= self.replaced_in()
        ]
        folders = [
            f"{self.path}/{name}"
            for manifest in manifests
            for name in manifest["arrived"]
        ]
        return self._load(folders, StructType.fromJson(self._manifest.schema))

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(schema=schema.jsonValue())

    def replace(
        self, rows: DataFrame, file_format: str = "parquet", check: Check = None
    ) -> None:
        """Overwrite the table. ``check`` validates the written rows and may raise to abort."""
        folders = self._write(rows, file_format)
        if check:
            check(self._load(self._paths(folders), rows.schema, file_format))
        self._commit(
            file_format=file_format,
            schema=rows.schema.jsonValue(),
            folders=folders,
            changes={},
            replaced_in=self._manifest.version + 1,
            arrived=[name for [name] in folders.values()],
        )

    def replace_periods(
        self, rows: DataFrame, periods: Collection[str], batch_id: int = -1
    ) -> None:
        """Overwrite the given periods with ``rows``, leaving other partitions unchanged."""
        manifest = self._manifest
        new_folders = self._write(rows, manifest.file_format)
        if unexpected_periods := sorted(set(new_folders) - set(periods)):
            raise ValueError(
                f"Rows belong to periods that are not being replaced: {unexpected_periods}"
            )
        retained_folders, retained_changes = (
            {
                period: names
                for period, names in folders_by_period.items()
                if period not in periods
            }
            for folders_by_period in (manifest.folders, manifest.changes)
        )
        self._commit(
            schema=rows.schema.jsonValue(),
            folders=retained_folders | new_folders,
            changes=retained_changes,
            last_batch=max(batch_id, manifest.last_batch),
        )

    def upsert(
        self, rows: DataFrame, keys: list[str], deleting: DataFrame | None = None
    ) -> None:
        """Insert or update ``rows`` by key, and delete the keys in ``deleting``.

        Uses merge-on-read: only the changes are written, until a period has enough of them to be
        compacted. Keys must be non-null and unique across both inputs. The operation is
        idempotent.
        """
        self.create_if_absent(rows.schema)
        manifest = self._manifest
        changes_df = rows.select(StructType.fromJson(manifest.schema).names)
        changes_df = changes_df.withColumn("_is_deleted", F.lit(False))
        if deleting is not None and manifest.folders:
            if self._period is not None:
                deleting = deleting.filter(self._period.isin(list(manifest.folders)))
            tombstones_df = deleting.select(*keys, F.lit(True).alias("_is_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        version = F.lit(manifest.version + 1).cast("long")
        new_folders = self._write(
            changes_df.withColumn("_version", version), manifest.file_format
        )
        change_folders = {
            period: manifest.changes.get(period, []) + names
            for period, names in new_folders.items()
            if period in manifest.folders
        }
        folders = new_folders | manifest.folders
        self._commit(
            folders=folders, changes=manifest.changes | change_folders, keys=keys
        )
        if periods_to_compact := [
            period for period in change_folders if self._is_worn(period)
        ]:
            self.replace_periods(self.read(periods_to_compact), periods_to_compact)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping committed batches that are replayed after a restart."""
        if self.holds_batch(batch_id):
            return
        folders = dict(self._manifest.folders)
        new_folders = self._write(rows, self._manifest.file_format)
        for period, names in new_folders.items():
            folders[period] = folders.get(period, []) + names
        self._commit(
            schema=rows.schema.jsonValue(),
            folders=folders,
            last_batch=batch_id,
            arrived=[name for [name] in new_folders.values()],
        )
        if periods_to_compact := [
            key for key in folders if len(folders[key]) > MAX_FOLDERS_PER_PERIOD
        ]:
            self._merge_small_folders(periods_to_compact, rows.schema)

    def _is_worn(self, period: str) -> bool:
        change_folders = self._manifest.changes[period]
        max_change_bytes = MAX_CHANGED_SHARE * sum(
            map(self._bytes, self._manifest.folders[period])
        )
        return (
            len(change_folders) > MAX_FOLDERS_PER_PERIOD
            or sum(map(self._bytes, change_folders)) > max_change_bytes
        )

    def _merge_small_folders(self, periods: list[str], schema: StructType) -> None:
        """Compact the small folders of each period.

        To limit write amplification, skip large folders that exceed all smaller ones combined.
        """
        folders = dict(self._manifest.folders)
        small_folders = {}
        for period in periods:
            candidates = sorted((self._bytes(name), name) for name in folders[period])
            while len(candidates) > 2 and candidates[-1][0] > sum(
                size for size, _ in candidates[:-1]
            ):
                candidates.pop()
            small_folders[period] = [name for _, name in candidates]
        compacted_folders = self._write(
            self._load(self._paths(small_folders), schema), self._manifest.file_format
        )
        for period in periods:
            large_folders = [
                name for name in folders[period] if name not in small_folders[period]
            ]
            folders[period] = large_folders + compacted_folders[period]
        self._commit(folders=folders)

    def _bytes(self, folder: str) -> int:
        return get_directory_size(self.spark, f"{self.path}/{folder}")

    def _paths(
        self,
        folders_by_period: dict[str, list[str]],
        periods: Collection[str] | None = None,
    ) -> list[str]:
        return [
            f"{self.path}/{name}"
            for period, names in folders_by_period.items()
            if periods is None or period in periods
            for name in names
        ]

    def _load(
        self, folders: list[str], schema: StructType, file_format: str = ""
    ) -> DataFrame:
        file_format = file_format or self._manifest.file_format
        options = _READ_OPTIONS.get(file_format, {})
        return self.spark.read.load(folders, file_format, schema, **options)

    def _write(self, rows: DataFrame, file_format: str) -> dict[str, list[str]]:
        name = f"write-{self._manifest.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        target_path = f"{self.path}/{name}"
        writer = rows.write
        if self._period is not None:
            # Rebalance so that small periods get one file and large ones are split across tasks.
            rebalanced_df = rows.withColumn("period", self._period).hint(
                "rebalance", "period"
            )
            writer = rebalanced_df.write.partitionBy("period")
        with limit_codegen_method_size(rows.sparkSession):
            writer.save(target_path, file_format, **_WRITE_OPTIONS.get(file_format, {}))
        if self._period is None:
            return {UNDATED: [name]}
        return {
            child.removeprefix("period="): [f"{name}/{child}"]
            for child in list_directory(self.spark, target_path)
            if child.startswith("period=")
        }

    def _commit(self, **updates) -> None:
        current_version = self._manifest.version
        content = {
            **asdict(self._manifest),
            "arrived": [],
            **updates,
            "version": current_version + 1,
        }
        self._document.publish(content, replacing=current_version)
        self._manifest = _Manifest(**content)


def publish(
    rows: DataFrame, path: str, file_format: str = "parquet", check: Check = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, then read it back and return it."""
    table = PublishedTable(rows.sparkSession, path)
    table.replace(rows, file_format, check)
    return table.read()
