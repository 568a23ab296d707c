"""Versioned output tables on plain Parquet, with atomic commits.

Each write puts its rows in a new directory under ``<path>/data`` and then commits a small numbered JSON manifest under
``<path>/versions``, which holds the description and lists the directories that make up the table. Until the manifest
exists, readers see the previous version. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.columns import quoted
from tillwatch.sources.files import SharedPath, create_writer
from tillwatch.sources.partitions import Partitioning
from tillwatch.sources.scratch import new_checkpoint_path

MAX_CHANGE_FOLDERS = 32

REMOVED = "_removed"
PART = "_part"
_WRITTEN_IN = "_written_in_version"

CommitMarker = str | int | dict | None


@dataclass(frozen=True)
class TableVersion:
    """Manifest of one table version: a base snapshot (``full_copy``) and the change sets written after it.

    Changes replace earlier rows with the same ``key``; without a key they are append-only. ``mark`` is the
    writer's commit marker, which lets a restarted job skip work that is already committed. ``part`` is the SQL
    partition expression used for every data directory, and ``names`` are the table's view names in the catalog.
    """

    number: int
    description: str
    schema: dict
    full_copy: str
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    mark: CommitMarker = None
    part: str | None = None
    names: list[str] = field(default_factory=list)


class VersionedTable:
    """A table that supports atomic overwrites, appends and upserts.

    If ``name`` is given, the table is also registered as a view in the session catalog, with its description as the
    comment. View names are persisted, and every later write refreshes the views. ``partitioning`` takes effect the
    next time the table is overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        name: str | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self._root = SharedPath(spark, path)
        self._names = {name} - {None}
        self._partitioning = partitioning

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        target: str | None,
        purpose: str,
        name: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> VersionedTable:
        """Open the table at ``target``, defaulting to the warehouse if it is named and to a new directory if not."""
        default_path = (
            name
            and f"{spark.conf.get('spark.sql.warehouse.dir')}/tillwatch.tables/{name.replace('`', '').lower()}"
        )
        table = cls(
            spark,
            target or default_path or new_checkpoint_path(spark, purpose),
            name,
            partitioning,
        )
        if name and table.version():
            table.register(name)
        return table

    def version(self) -> TableVersion | None:
        """Return the current version, or ``None`` before the first commit."""
        versions_dir = self._root / "versions"
        manifests = [name for name in versions_dir.names() if name.endswith(".json")]
        return (
            TableVersion(**json.loads((versions_dir / manifests[-1]).read_text()))
            if manifests
            else None
        )

    def mark(self) -> CommitMarker:
        current = self.version()
        return current.mark if current else None

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version. The DataFrame stays valid while later versions are written.

        A partitioned table is pruned to the given ``partitions``; an unpartitioned table is read in full.
        """
        return self._rows(self._current(), partitions)

    def read_parts_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        partition_expr = self._current().part
        return self.read(
            partition_expr
            and [
                value
                for (value,) in rows.selectExpr(partition_expr).distinct().collect()
            ]
        )

    def replace(
        self, rows: DataFrame, description: str, mark: CommitMarker = None
    ) -> None:
        """Overwrite the table with ``rows``."""
        current = self.version()
        partition_expr = self._partitioning and self._partitioning(rows)
        number, names = (current.number + 1, current.names) if current else (1, [])
        folder = self._write(rows, partition_expr)
        self._publish(
            TableVersion(
                number,
                description,
                rows.schema.jsonValue(),
                folder,
                mark=mark,
                part=partition_expr,
                names=names,
            )
        )

    def append(
        self, rows: DataFrame, description: str, mark: CommitMarker = None
    ) -> None:
        """Append ``rows``. Appends and upserts cannot be mixed on the same table."""
        self.upsert(rows, (), description, mark=mark)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        description: str,
        mark: CommitMarker = None,
    ) -> DataFrame:
        """Delete existing rows that match ``rows`` on ``key`` (null-safe), insert ``rows``, and return those inserted.

        Keys need not be unique. A row whose optional ``REMOVED`` column is true is a tombstone: it only deletes its
        key. In a partitioned table, the change set must include a row or tombstone in every partition that already
        holds the key. Only the change set is written, so the cost scales with its size rather than the table's.
        """
        is_tombstone = (
            F.col(REMOVED).eqNullSafe(True) if REMOVED in rows.columns else F.lit(False)
        )
        current = self.version()
        if current is None:
            self.replace(rows.filter(~is_tombstone).drop(REMOVED), description, mark)
            return self.read()
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(current.schema)
        }
        if dict(rows.drop(REMOVED).dtypes) != expected_dtypes or (
            current.changes and current.key != list(key)
        ):
            raise ValueError(
                f"the change does not have the columns and key of the table at {self.path}"
            )
        number = current.number + 1
        folder = self._write(
            rows.withColumns({REMOVED: is_tombstone, _WRITTEN_IN: F.lit(number)}),
            current.part,
        )
        changes = [*current.changes, folder]
        new_version = replace(
            current,
            number=number,
            description=description,
            changes=changes,
            key=list(key),
            mark=mark,
        )
        self._publish(
            self._compacted(new_version)
            if len(changes) > MAX_CHANGE_FOLDERS
            else new_version
        )
        return (
            self._scan(new_version, [folder])
            .filter(~F.col(REMOVED))
            .drop(REMOVED, _WRITTEN_IN)
        )

    def compact(self) -> None:
        """Rewrite the table as a single base snapshot, so that reads no longer need to merge change sets."""
        current = self._current()
        if current.changes:
            self._publish(self._rewritten(replace(current, number=current.number + 1)))

    def register(self, name: str) -> None:
        """Register the table as a catalog view that later writes keep up to date."""
        current = self._current()
        if name in current.names:
            self._point_names(current)
        else:
            self._publish(
                replace(
                    current, number=current.number + 1, names=[*current.names, name]
                )
            )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and aborted runs, for the owner to expire after the last run ends."""
        current = self.version()
        referenced = {current.full_copy, *current.changes} if current else set()
        return [
            self._folder(name)
            for name in (self._root / "data").names()
            if name not in referenced
        ]

    def _current(self) -> TableVersion:
        current = self.version()
        if current is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return current

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _write(self, rows: DataFrame, part: str | None) -> str:
        name = uuid.uuid4().hex
        folder = self._folder(name)
        if part is None:
            create_writer(rows).parquet(folder)
            return name
        create_writer(
            rows.withColumn(PART, F.expr(part)).hint("rebalance", PART)
        ).parquet(folder, partitionBy=PART)
        if not any(
            entry.startswith(PART) for entry in SharedPath(self.spark, folder).names()
        ):
            # SQL readers infer the schema from a data file, and an empty partitioned write produces none.
            rows.limit(0).write.parquet(f"{folder}/{PART}=0")
        return name

    def _publish(self, version: TableVersion) -> None:
        version = replace(version, names=sorted({*version.names, *self._names}))
        (self._root / f"versions/{version.number:010d}.json").create_text(
            json.dumps(asdict(version), indent=1)
        )
        self._point_names(version)

    def _point_names(self, version: TableVersion) -> None:
        """Refresh the catalog views. ``ALTER VIEW`` is atomic for readers, whereas replacing a view drops it first."""
        columns = quoted(
            *StructType.fromJson(version.schema).names, REMOVED, _WRITTEN_IN
        )
        comment = version.description.replace("\\", "\\\\").replace("'", "\\'")
        for name in version.names:
            data_prefix = f"parquet.`{self._root.qualified()}/data"
            changes_sql = " UNION ALL ".join(
                f"SELECT {columns} FROM {data_prefix}/{folder}`"
                for folder in version.changes
            )
            query = _snapshot_sql(version).format(
                full_copy=f"{data_prefix}/{version.full_copy}`",
                changes=f"({changes_sql})",
            )
            if self.spark.catalog.tableExists(name):
                self.spark.sql(f"ALTER VIEW {name} AS {query}")
                self.spark.sql(
                    f"ALTER VIEW {name} SET TBLPROPERTIES ('comment' = '{comment}')"
                )
            else:
                self.spark.sql(f"CREATE VIEW {name} COMMENT '{comment}' AS {query}")

    def _scan(
        self,
        version: TableVersion,
        folders: Sequence[str],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if version.full_copy not in folders:
            schema.add(REMOVED, "boolean").add(_WRITTEN_IN, "integer")
        df = reduce(
            DataFrame.union,
            (
                self.spark.read.schema(schema).parquet(self._folder(name))
                for name in folders
            ),
        )
        return (
            df.filter(F.col(PART).isin(*partitions))
            if version.part and partitions is not None
            else df
        ).drop(PART)

    def _rows(
        self, version: TableVersion, partitions: Collection[int] | None = None
    ) -> DataFrame:
        base_df = self._scan(version, [version.full_copy], partitions)
        if not version.changes:
            return base_df
        return self.spark.sql(
            _snapshot_sql(version),
            full_copy=base_df,
            changes=self._scan(version, version.changes, partitions),
        )

    def _compacted(self, version: TableVersion) -> TableVersion:
        """Merge the change sets. The base snapshot is rewritten only once their total size exceeds its own."""
        base_size, *change_sizes = (
            SharedPath(self.spark, self._folder(name)).size()
            for name in (version.full_copy, *version.changes)
        )
        if sum(change_sizes) > base_size:
            return self._rewritten(version)
        latest_changes_df = self.spark.sql(
            _latest_changes_sql(version), changes=self._scan(version, version.changes)
        )
        return replace(version, changes=[self._write(latest_changes_df, version.part)])

    def _rewritten(self, version: TableVersion) -> TableVersion:
        return replace(
            version,
            full_copy=self._write(self._rows(version), version.part),
            changes=[],
        )


def write_table(
    rows: DataFrame, target: str | None, description: str, name: str | None = None
) -> DataFrame:
    """Overwrite the table at ``target`` with ``rows``, register it as ``name`` if given, and return the written data."""
    table = VersionedTable.at(rows.sparkSession, target, "table", name)
    table.replace(rows, description)
    return table.read()


def _snapshot_sql(version: TableVersion) -> str:
    """Build the SQL that selects a version's rows, with ``{full_copy}`` and ``{changes}`` as table placeholders."""
    columns = (
        quoted(*StructType.fromJson(version.schema).names)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    base_sql = f"SELECT {columns} FROM {{full_copy}} AS stored"
    if not version.changes:
        return base_sql
    if version.key:
        changed_keys_sql = f"SELECT DISTINCT {quoted(*version.key)} FROM {{changes}}"
        base_sql += f" ANTI JOIN ({changed_keys_sql}) AS changed ON {_null_safe_equals_sql(version.key)}"
    return f"{base_sql} UNION ALL SELECT {columns} FROM ({_latest_changes_sql(version)}) WHERE NOT {REMOVED}"


def _latest_changes_sql(version: TableVersion) -> str:
    """Build the SQL that selects the change rows not superseded by a later version, including tombstones."""
    all_changes_sql = "SELECT * FROM {changes} AS stored"
    if not version.key or len(version.changes) == 1:
        return all_changes_sql
    max_version_sql = f"SELECT {quoted(*version.key)}, max({_WRITTEN_IN}) AS {_WRITTEN_IN} FROM {{changes}} GROUP BY ALL"
    return f"{all_changes_sql} SEMI JOIN ({max_version_sql}) AS changed ON {_null_safe_equals_sql([*version.key, _WRITTEN_IN])}"


def _null_safe_equals_sql(columns: Sequence[str]) -> str:
    return " AND ".join(
        f"stored.`{column}` <=> changed.`{column}`" for column in columns
    )
