"""Atomic commits on plain Parquet: write new data directories, then publish a manifest that lists them.

    <root>/data/write=v<n>-<id>/...     immutable data written for version n
    <root>/versions/<n>/manifest.json   the directories that make up version n

Readers use the latest manifest, so they never see a partial write, and an interrupted job has no visible effect.
Only one writer can commit each version number, which prevents lost updates (optimistic concurrency control).
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revledger.errors import PublishConflictError
from revledger.operators.frames import create_empty_df
from revledger.schemas import Table
from revledger.sources import files
from revledger.sources.parquet import read_parquet, write_staged

_WRITE_DIR_PREFIX = "write=v"


@dataclass(frozen=True)
class Version:
    """A manifest of each dataset's directories, with commit metadata in ``notes``. Version 0 is empty."""

    number: int = 0
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def folders_of(self, *datasets: str) -> list[str]:
        """Return the data directories of the given datasets."""
        return [
            data_dir for name in datasets for data_dir in self.folders.get(name, ())
        ]


@dataclass(frozen=True)
class VersionedStore:
    """A directory of datasets that are versioned and committed together."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        """Return whether any data has been written to the store, published or not."""
        return files.exists(self.spark, self.path(""))

    def latest(self) -> Version:
        """Return the latest version, found by exponential search since version numbers are contiguous."""

        def is_unpublished(version_number: int) -> bool:
            return not files.exists(self.spark, self._version_folder(version_number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return self.version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )

    def version(self, version_number: int) -> Version:
        """Load the manifest of the given version."""
        if version_number == 0:
            return Version()
        return Version(
            **json.loads(
                files.read_text(
                    self.spark, f"{self._version_folder(version_number)}/manifest.json"
                )
            )
        )

    def path(self, data_dir: str) -> str:
        """Return the full path of a directory returned by ``write``."""
        return f"{self.root}/data/{data_dir}"

    def read(self, data_dirs: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data directories."""
        if not data_dirs:
            return create_empty_df(self.spark, schema)
        return read_parquet(
            self.spark, schema, *map(self.path, data_dirs), basePath=self.path("")
        )

    def write(
        self, base: Version, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Stage ``df`` for the version after ``base`` in a new, unpublished directory, and return its name."""
        data_dir = f"{_WRITE_DIR_PREFIX}{base.number + 1}-{uuid.uuid4().hex}"
        write_staged(df, self.path(data_dir), partition_by)
        return data_dir

    def publish(
        self,
        base: Version,
        dataset_dirs: Mapping[str, Sequence[str]],
        metadata: Mapping[str, Any],
    ) -> Version:
        """Commit the version after ``base``, replacing the given datasets and metadata entries.

        Raises ``PublishConflictError`` if ``base`` is no longer the latest version.
        """
        version = Version(
            base.number + 1,
            {**base.folders, **dataset_dirs},
            {**base.notes, **metadata},
        )
        version_dir = self._version_folder(version.number)
        with files.staging_for(self.spark, version_dir) as staging_dir:
            files.write_text(
                self.spark,
                f"{staging_dir}/manifest.json",
                json.dumps(asdict(version), indent=1),
            )
            try:
                files.move_into_place(self.spark, staging_dir, version_dir)
            except FileExistsError as exc:
                raise PublishConflictError(
                    f"another run has published {version_dir}"
                ) from exc
        return version

    def replace(self, table: Table, df: DataFrame) -> None:
        """Publish a new version that fully overwrites ``table`` with ``df``."""
        base = self.latest()
        self.publish(base, {table.name: [self.write(base, df)]}, {})

    def read_table(self, table: Table, version: Version | None = None) -> DataFrame:
        """Read a table's dataset at ``version``, defaulting to the latest."""
        return self.read(
            (version or self.latest()).folders_of(table.name), table.schema
        )

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the paths not referenced by the last ``keep`` versions, for a lifecycle rule to expire.

        Includes orphaned writes from interrupted or conflicting jobs, but nothing that could still be published.
        """
        if keep < 1:
            raise ValueError("the newest version must be kept")
        latest_number = self.latest().number
        retained_versions = map(
            self.version, range(latest_number, max(latest_number - keep, 0), -1)
        )
        referenced = {
            data_dir
            for version in retained_versions
            for data_dir in version.folders_of(*version.folders)
        }
        referenced_parents = {
            posixpath.dirname(data_dir) for data_dir in referenced if "/" in data_dir
        }
        candidates = {
            name
            for name in self.parts_of("")
            if int(name.removeprefix(_WRITE_DIR_PREFIX).split("-")[0]) <= latest_number
        }
        partitions = {
            f"{data_dir}/{name}"
            for data_dir in referenced_parents
            for name in self.parts_of(data_dir)
        }
        return [
            self.path(data_dir)
            for data_dir in sorted(
                (candidates | partitions) - referenced - referenced_parents
            )
        ]

    def parts_of(self, data_dir: str) -> list[str]:
        """List the partition names directly under a data directory."""
        return [
            name
            for name in files.list_dir(self.spark, self.path(data_dir))
            if "=" in name
        ]

    def _version_folder(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number:010d}"
