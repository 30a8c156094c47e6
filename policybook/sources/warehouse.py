"""Versioned Parquet tables with atomic multi-table commits.

Spark's overwrite deletes a table before it writes the new one, and its append can fail partway.
Jobs that must recover from a failure therefore write each result to a new folder, and then commit
a small manifest that lists the folders of every table::

    <root>/<table>/<unique name>/part-*.parquet
    <root>/_versions/<number>.json

Readers use the latest version, so they never see uncommitted data. Older versions stay readable
until they are expired. A warehouse supports one writer at a time.

Merges are merge-on-read and rewrite no files. They append their rows as a new layer and the
superseded keys as tombstones, which hide those keys in all earlier layers until compaction.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64
from pyspark.sql.types import IntegerType, StructType

from policybook.functions.logic import all_of
from policybook.operators.joins import prune_by_id_ranges, skew_safe_join
from policybook.operators.skew import materialize_unless_small
from policybook.sources.files import Location, NewFolder
from policybook.sources.scratch import shared_folder, run_concurrently

_LAYER = "_layer"


class Snapshot:
    """A read-only view of the tables and job progress metadata at one version."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.progress: dict[str, object] = manifest["progress"]
        self._root = root
        self._tables = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def piece_count(self, name: str) -> int:
        """Return the number of layers in the table. Each append or merge adds one."""
        return len(self._tables[name]["parts"])

    def is_current(self, name: str) -> bool:
        """Return whether the table exists and its upstream tables are unchanged since its build."""
        upstream_states = self._tables.get(name, {}).get("built_from", {})
        return name in self and upstream_states == self._states(upstream_states)

    def read(self, name: str) -> DataFrame:
        """Read a table by name, applying any tombstones."""
        if name not in self:
            raise LookupError(f"no table {name!r} has been published in {self._root}")
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        if not metadata.get("tombstones"):
            return self._scan(name, "parts", schema)

        key_schema = StructType([schema[key] for key in metadata["key"]])
        df = self._scan(name, "parts", schema.add(_LAYER, IntegerType()))
        tombstones = self._scan(
            name, "tombstones", key_schema.add(_LAYER, IntegerType())
        )
        keys_match = all_of(
            df[key].eqNullSafe(tombstones[key]) for key in metadata["key"]
        )
        is_earlier_layer = coalesce(df[_LAYER], lit(0)) < tombstones[_LAYER]
        return df.join(tombstones, keys_match & is_earlier_layer, "left_anti").drop(
            _LAYER
        )

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the table's rows that match ``keys_df`` in a null-safe join on all its columns.

        A large table is pruned to the ID ranges in ``keys_df``, and the result is materialized so
        that reusing it does not rescan the table.
        """
        pruned_df = prune_by_id_ranges(keys_df, self.read(name), keys_df.columns[0])
        return materialize_unless_small(
            skew_safe_join(
                pruned_df, keys_df, keys_df.columns, "left_semi", null_safe=True
            )
        )

    def _scan(self, name: str, layer_type: str, schema: StructType) -> DataFrame:
        paths = [
            f"{self._root}/{name}/{folder}" for folder in self._tables[name][layer_type]
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _states(self, names: Iterable[str]) -> dict[str, str | None]:
        return {
            name: self._tables[name]["parts"][-1] if name in self else None
            for name in names
        }


class Transaction(Snapshot):
    """Changes that are written eagerly but are invisible to other readers until committed."""

    def __init__(self, warehouse: "Warehouse", manifest: dict):
        super().__init__(warehouse.spark, warehouse.root, manifest)
        self._new_folder = warehouse.new_folder

    def replace(
        self, tables: Mapping[str, DataFrame], built_from: Sequence[str] = ()
    ) -> None:
        """Overwrite each table. It becomes stale when a table in ``built_from`` changes."""
        upstream_states = self._states(built_from)
        parts = run_concurrently(
            self.spark, lambda name: self._write(name, tables[name]), tables
        )
        for name, df in tables.items():
            schema = df.schema.toNullable().jsonValue()
            self._tables[name] = {
                "schema": schema,
                "parts": [parts[name]],
                "built_from": upstream_states,
            }

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to each table, creating it if it does not exist."""

        def append_table(name: str) -> None:
            if name in self:
                layer = self._write(name, self._as_next_layer(name, tables[name]))
                self._tables[name]["parts"].append(layer)
            else:
                self.replace({name: tables[name]})

        run_concurrently(self.spark, append_table, tables)

    def merge(
        self, name: str, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows that match ``keys_df`` with the result of applying ``transform`` to them.

        Supports inserts, updates and deletes without rewriting unmatched rows.
        """
        matched_df = self.matching(name, keys_df)
        self.supersede(name, matched_df.select(*keys_df.columns), transform(matched_df))

    def supersede(self, name: str, keys_df: DataFrame, df: DataFrame) -> None:
        """Write tombstones for ``keys_df`` and append ``df``, without reading the table."""
        metadata = self._tables[name]
        if metadata.get("key", keys_df.columns) != keys_df.columns:
            raise ValueError(
                f"{name!r} is merged on {metadata['key']}; compact it to change that"
            )
        layers = {
            "parts": self._as_next_layer(name, df),
            "tombstones": keys_df.distinct().withColumn(
                _LAYER, lit(self.piece_count(name))
            ),
        }
        folders = run_concurrently(
            self.spark, lambda layer_type: self._write(name, layers[layer_type]), layers
        )
        metadata["key"] = keys_df.columns
        for layer_type, folder in folders.items():
            metadata.setdefault(layer_type, []).append(folder)

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``df`` on ``key_columns``, creating the table if it does not exist."""
        if name in self:
            self.supersede(name, df.select(*key_columns), df)
        else:
            self.replace({name: df})

    def compact(self) -> None:
        """Compact each table into a single layer. A merged table is clustered by its merge key."""

        def read_clustered(name: str) -> DataFrame:
            df = self.read(name)
            key_columns = self._tables[name].get("key")
            # The row hash lets a skewed key be split across several files.
            return (
                df.orderBy(*key_columns, xxhash64(*df.columns)) if key_columns else df
            )

        self.replace(
            {
                name: read_clustered(name)
                for name in self._tables
                if self.piece_count(name) > 1
            }
        )

    def _as_next_layer(self, name: str, df: DataFrame) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{df.schema.simpleString()} does not fit the table {name!r}"
            )
        return df.select(*schema.names, lit(self.piece_count(name)).alias(_LAYER))

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        df.write.parquet(folder.uri)
        return folder.name


class Warehouse:
    """A folder of versioned tables. ``root`` defaults to a new folder under the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root.rstrip("/")
            if root
            else f"{shared_folder(spark)}/warehouse-{uuid4().hex}"
        )
        self._known_version = 0
        self._own_folders: dict[str, NewFolder] = {}

    def version(self) -> int:
        """Return the latest committed version number, or 0 before the first commit."""
        # Versions are consecutive, so an exponential search finds the latest without listing them.
        step = 1
        while step:
            if self._version_file(self._known_version + step).exists():
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent view of all tables at ``version``, which defaults to the latest."""
        latest_manifest = self._listing(self.version())
        if version is not None and version < latest_manifest.get("oldest_version", 0):
            raise LookupError(f"version {version} of {self.root} has been forgotten")
        manifest = latest_manifest if version is None else self._listing(version)
        return Snapshot(self.spark, self.root, manifest)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and read it back."""
        with self.transaction() as changes:
            changes.replace({name: df})
        return changes.read(name)

    def compact(self) -> None:
        """Rewrite each table that has multiple layers as a single layer of well-sized files."""
        with self.transaction() as changes:
            changes.compact()

    def forget_history(self) -> list[str]:
        """Expire all earlier versions and return their unreferenced folders that remain on disk.

        Unreferenced folders written by this instance are deleted. Those from earlier runs are
        left for the storage owner to delete.
        """
        version = self.version()
        latest_manifest = self._listing(version)
        if latest_manifest.get("oldest_version", 1) < version:
            new_manifest = latest_manifest | {"oldest_version": version + 1}
            self._version_file(version + 1).create_text(json.dumps(new_manifest))
        active_folders = self._folders(latest_manifest)
        for uri in self._own_folders.keys() - active_folders:
            self._own_folders.pop(uri).remove()
        historical_folders = {
            uri
            for old_version in range(1, version)
            for uri in self._folders(self._listing(old_version))
        }
        return sorted(
            uri
            for uri in historical_folders - active_folders
            if Location(self.spark, uri).exists()
        )

    def new_folder(self, table_name: str) -> NewFolder:
        """Allocate a folder for a table's new data files and track it for cleanup."""
        folder = NewFolder(Location(self.spark, f"{self.root}/{table_name}"), "layer")
        self._own_folders[folder.uri] = folder
        return folder

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the block as one version, unless the block raises."""
        version = self.version()
        manifest = self._listing(version)
        original_json = json.dumps(manifest)
        yield Transaction(self, manifest)
        if (updated_json := json.dumps(manifest)) != original_json:
            self._version_file(version + 1).create_text(updated_json)

    def _listing(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "progress": {}}
        return json.loads(self._version_file(version).read_text())

    def _folders(self, manifest: dict) -> set[str]:
        return {
            f"{self.root}/{name}/{folder}"
            for name, metadata in manifest["tables"].items()
            for folder in (*metadata["parts"], *metadata.get("tombstones", ()))
        }

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:010d}.json")
