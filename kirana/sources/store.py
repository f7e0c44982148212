"""A Parquet table store with all-or-nothing publishing.

Parquet files have no MERGE, primary keys or identity columns, and a path
cannot be overwritten while it is being read.  The store therefore keeps
every table version in its own folder and publishes a set of versions
together by writing one manifest:

    <root>/<table>/<run>/...            table data (Parquet)
    <root>/_manifest/version=<n>/...    one JSON row per published table part

A table is the union of its parts, so an append publishes one more part and
leaves the existing files alone, while an upsert publishes a single new part.

A manifest only becomes visible when Spark commits its write job, so a run
that fails or is stopped before publishing leaves the previous state in
place, and a restart simply computes and publishes again.  Readers use the
highest complete manifest version.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kirana.session import NOTHING_WRITTEN


class TableStore:
    """Versioned tables under one root folder (a shared file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: tuple[int, dict[str, list[str]]] | None = None

    # -- manifest -----------------------------------------------------------
    def _load(self) -> tuple[int, dict[str, list[str]]]:
        """(latest version, table -> paths), read with one small job."""
        if self._state is not None:
            return self._state
        try:
            rows = (
                self.spark.read.schema("table string, path string, run string, version bigint")
                .json(f"{self.root}/_manifest")
                .collect()
            )
        except AnalysisException as error:
            # Only a store that nobody has published to is empty.
            if error.getCondition() not in NOTHING_WRITTEN:
                raise
            rows = []
        latest = max((r["version"] for r in rows), default=0)
        tables: dict[str, list[str]] = {}
        for r in sorted(rows, key=lambda r: r["path"] or ""):
            if r["version"] == latest and r["table"]:
                tables.setdefault(r["table"], []).append(r["path"])
        self._state = (latest, tables)
        return self._state

    def refresh(self) -> None:
        """Forget the cached manifest, e.g. after another writer published."""
        self._state = None

    def current(self) -> dict[str, list[str]]:
        """Published table name -> data paths, from the latest manifest."""
        return dict(self._load()[1])

    def version(self) -> int:
        return self._load()[0]

    # -- reading and writing -------------------------------------------------
    def exists(self, name: str) -> bool:
        return name in self.current()

    def read(self, name: str) -> DataFrame:
        paths = self.current()
        if name not in paths:
            raise KeyError(f"table {name!r} is not published in {self.root}")
        return self.spark.read.parquet(*paths[name])

    def stage(self, name: str, df: DataFrame, run: str | None = None) -> str:
        """Write a new version of a table without publishing it."""
        run = run or uuid.uuid4().hex[:12]
        path = f"{self.root}/{name}/{run}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def _write_manifest(self, tables: Mapping[str, list[str]]) -> int:
        # A marker row keeps even an empty manifest visible as a version.
        version = self.version() + 1
        run = uuid.uuid4().hex[:12]
        rows = [("", "", run)] + [(t, p, run) for t, ps in sorted(tables.items()) for p in ps]
        columns = dict(zip(("table", "path", "run"), map(list, zip(*rows, strict=True)), strict=True))
        (
            self.spark.createDataFrame(pa.table(columns))  # Arrow data needs no Python worker
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/_manifest/version={version}")
        )
        self._state = (version, {t: list(ps) for t, ps in tables.items()})
        return version

    def publish(self, replaced: Mapping[str, str], appended: Mapping[str, str] | None = None) -> int:
        """Publish staged parts together; other tables keep their version.

        ``replaced`` tables become exactly the staged part; ``appended``
        tables gain the staged part next to their existing ones.
        """
        tables = dict(self.current())
        for t, p in replaced.items():
            tables[t] = [p]
        for t, p in (appended or {}).items():
            tables[t] = [*tables.get(t, []), p]
        return self._write_manifest(tables)

    def write_all(
        self, replace: Mapping[str, DataFrame], append: Mapping[str, DataFrame] | None = None
    ) -> int:
        """Stage every table, then publish them all in one manifest."""
        run = uuid.uuid4().hex[:12]
        replaced = {name: self.stage(name, df, run) for name, df in replace.items()}
        appended = {name: self.stage(name, df, run) for name, df in (append or {}).items()}
        return self.publish(replaced, appended)

    def ensure(self, schemas) -> dict[str, DataFrame]:
        """Create every table of ``schemas`` (name -> StructType) that is absent, empty.

        Existing tables are left as they are.  Returns all of them as read.
        """
        missing = {n: s for n, s in schemas.items() if n not in self.current()}
        if missing:
            self.write_all(replace={n: self.spark.createDataFrame([], s) for n, s in missing.items()})
        return {n: self.read(n) for n in schemas}

    def reset(self, names) -> int:
        """Publish a state in which ``names`` are dropped (empty)."""
        drop = set(names)
        return self._write_manifest({t: p for t, p in self.current().items() if t not in drop})
