"""Warehouse versions: readers switch from one complete set of tables to the next at once.

Every load writes its tables to a folder of its own.  Only when all are there
does it write one small manifest, which names the tables of the new version
and those of the version before it.  Manifests are numbered and never changed,
and readers follow the highest number.  So at any moment, also after a stop,
they see all tables of one load; on object stores too, as no folder is moved.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from almacen.sources import fs
from almacen.sources.writers import write_table

MANIFESTS, LOADS = "_versions", "_loads"


class WarehouseVersions:
    """The current and the previous version of the tables under one folder.

    One load at a time may publish; a second one that finishes at the same
    moment fails and changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._made: set[str] = set()

    def _latest(self) -> tuple[int, dict]:
        names = [n for n, _ in fs.list_dir(self.spark, fs.join(self.root, MANIFESTS)) if n.endswith(".json") and n[0] != "."]
        if not names:
            return 0, {"current": {}, "previous": {}}
        return int(max(names).split(".")[0]), json.loads(fs.read_text(self.spark, fs.join(self.root, MANIFESTS, max(names))))

    def paths(self, version: str = "current") -> dict[str, str]:
        """Where each table of the ``current`` or ``previous`` version lies."""
        return {name: fs.join(self.root, path) for name, path in self._latest()[1][version].items()}

    def read(self, version: str = "current") -> dict[str, DataFrame]:
        """The tables of one version; a query that has begun keeps reading it whatever is published meanwhile."""
        return {name: self.spark.read.parquet(path) for name, path in self.paths(version).items()}

    def _switch(self, number: int, current: Mapping[str, str], previous: Mapping[str, str]) -> None:
        manifest = json.dumps({"current": dict(current), "previous": dict(previous)}, indent=1)
        fs.mkdirs(self.spark, fs.join(self.root, MANIFESTS))
        fs.write_text(self.spark, fs.join(self.root, MANIFESTS, f"{number:012d}.json"), manifest)
        self._prune()

    def restore_previous(self) -> None:
        """Make the previous version the current one again, and the current one the previous."""
        number, held = self._latest()
        if not held["previous"]:
            raise ValueError("there is no previous version")
        self._switch(number + 1, held["previous"], held["current"])

    def _prune(self) -> None:
        """Delete what this object published and neither version uses any more."""
        held = self._latest()[1]
        used = {path.rsplit("/", 1)[0] for version in held.values() for path in version.values()}
        for load in self._made - used:
            fs.delete_folder(self.spark, fs.join(self.root, load))
        self._made &= used

    def unused_loads(self) -> list[str]:
        """Folders of older versions and of loads that failed, for a clean-up rule; a load under way is among them."""
        held = self._latest()[1]
        used = {path.rsplit("/", 1)[0] for version in held.values() for path in version.values()}
        loads = [fs.join(LOADS, name) for name, _ in fs.list_dir(self.spark, fs.join(self.root, LOADS))]
        return [fs.join(self.root, load) for load in loads if load not in used]

    def load(self) -> Load:
        """Begin a new version."""
        return Load(self, fs.join(LOADS, uuid.uuid4().hex))


class Load:
    """Tables being written for the next version; readers see none of them before :meth:`commit`."""

    def __init__(self, versions: WarehouseVersions, folder: str):
        self.versions, self.folder = versions, folder
        self.number, held = versions._latest()
        self.replaced = held["current"]
        self.staged: dict[str, str] = {}

    def stage(self, name: str, df: DataFrame) -> str:
        path = fs.join(self.versions.root, self.folder, name)
        write_table(df, path)
        self.staged[name] = path
        return path

    def commit(self) -> dict[str, str]:
        """Switch readers to the tables of this load."""
        tables = {name: fs.join(self.folder, name) for name in self.staged}
        self.versions._switch(self.number + 1, tables, self.replaced)
        self.versions._made.add(self.folder)
        return self.staged
