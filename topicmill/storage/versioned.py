"""Versioned Parquet tables with atomic commits.

Each version is written to a new directory and then committed with a marker file. Readers only load committed versions,
so they never see a partial write, and an interrupted write can be retried. Commits are never modified or deleted.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.operators.bounds import broadcast_if_small, create_local_dataframe
from topicmill.storage import files


@dataclass(frozen=True)
class Version:
    """A committed version: a full snapshot if ``whole`` is true, otherwise a delta of changed rows."""

    number: int
    whole: bool

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{'whole' if self.whole else 'changes'}"


class VersionedTable:
    """A single-writer versioned table stored under ``folder``.

    With a ``key``, writes are upserts that replace all existing rows with the same key; without one, they are
    appends. The cost of a delta depends only on its own rows. After ``merge_after`` versions, a keyed table is
    compacted into a full snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        merge_after: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.merge_after = merge_after
        self._known: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        if not self._known:
            names = files.list_names(self.spark, files.join(self.folder, "_published"))
            markers = (name for name in names if not files.is_hidden(name))
            self._known = [
                Version(number, name.endswith("whole"))
                for number, name in enumerate(markers)
            ]
        # Versions are consecutive and immutable, so list the history once and then only probe for new commits.
        while new_version := self._published_as(len(self._known)):
            self._known.append(new_version)
        return list(self._known)

    def next_version(self) -> int:
        """Return the next version number to write, or 0 for a new table."""
        return len(self.versions())

    def note(self) -> dict:
        """Return the commit metadata of the latest version."""
        versions = self.versions()
        return (
            json.loads(files.read_first_line(self.spark, self._marker(versions[-1])))
            if versions
            else {}
        )

    def superseded(self) -> list[str]:
        """Return the data directories that the current version no longer needs, for use by a retention policy."""
        live_versions = self._live()
        return [
            self._data(version)
            for version in self.versions()
            if version not in live_versions
        ]

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or the table as it was prior to version ``before``.

        ``matching`` contains some or all key columns. Only rows with those values are returned, and the filter is
        applied before versions are merged. Files are sorted by key, so a narrow key range, such as the documents
        that a sampler has just written, lets the scan skip most of the table.
        """
        live_versions = self._live(before)
        if not live_versions:
            return create_local_dataframe(self.spark, [], self.schema)
        version_dfs = (
            [self._scan([version]) for version in live_versions]
            if self.key
            else [self._scan(live_versions)]
        )
        if matching is not None:
            leading_key = F.col(matching.columns[0])
            in_range = leading_key.between(
                *matching.agg(F.min(leading_key), F.max(leading_key)).first()
            )
            keys_df = broadcast_if_small(matching)
            version_dfs = [
                df.filter(in_range).join(keys_df, matching.columns, "left_semi")
                for df in version_dfs
            ]
        return self._merge(version_dfs)

    def write(self, df: DataFrame, version: int) -> None:
        """Upsert or append ``df`` as ``version``. Writing an already committed version is a no-op."""
        live_versions = self._live()
        if self.key and len(live_versions) >= self.merge_after:
            self.replace(
                self._merge(
                    [*(self._scan([v]) for v in live_versions), self._typed(df)]
                ),
                version,
            )
        else:
            self._publish(df, Version(version, whole=False), {})

    def replace(
        self, df: DataFrame, version: int, metadata: dict | None = None
    ) -> None:
        """Overwrite the table with ``df`` as ``version``, committing ``metadata`` atomically with the data."""
        self._publish(df, Version(version, whole=True), metadata or {})

    def _publish(self, df: DataFrame, version: Version, metadata: dict) -> None:
        expected = self.next_version()
        if version.number > expected:
            raise ValueError(
                f"{self.folder} lacks step {expected}, so it can't take step {version.number}"
            )
        if version.number == expected:
            typed_df = self._typed(df)
            output_df = (
                typed_df.sortWithinPartitions(self.key) if self.key else typed_df
            )
            output_df.write.mode("overwrite").parquet(self._data(version))
            files.publish_line(self.spark, self._marker(version), json.dumps(metadata))

    def _published_as(self, number: int) -> Version | None:
        candidates = (Version(number, is_snapshot) for is_snapshot in (False, True))
        return next(
            (
                version
                for version in candidates
                if files.exists(self.spark, self._marker(version))
            ),
            None,
        )

    def _live(self, before: int | None = None) -> list[Version]:
        versions = [
            version
            for version in self.versions()
            if before is None or version.number < before
        ]
        snapshot_index = max(
            (i for i, version in enumerate(versions) if version.whole), default=0
        )
        return versions[snapshot_index:]

    def _merge(self, version_dfs: list[DataFrame]) -> DataFrame:
        """Keep the latest rows per key. The large base is only anti-joined; the window runs over the deltas alone."""
        base_df, *delta_dfs = version_dfs
        if not delta_dfs:
            return base_df.select(self.schema.names)
        changes_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_step", F.lit(i)) for i, df in enumerate(delta_dfs)),
        )
        latest_version = F.max("_step").over(Window.partitionBy(self.key))
        latest_df = changes_df.withColumn("_last", latest_version).filter(
            F.col("_step") == F.col("_last")
        )
        unchanged_df = base_df.join(changes_df.select(self.key), self.key, "left_anti")
        return unchanged_df.select(self.schema.names).union(
            latest_df.select(self.schema.names)
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _scan(self, versions: list[Version]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(files.escape_glob(self._data(v)) for v in versions)
        )

    def _data(self, version: Version) -> str:
        return files.join(self.folder, version.name)

    def _marker(self, version: Version) -> str:
        return files.join(self.folder, "_published", version.name)
