"""Tables that change together and are published as one version by a single pointer.

Each version writes only the rows it changes, as a new part of their table, and then a
small pointer file that lists the parts of all tables. Readers follow the newest pointer,
so after a crash between two writes they still find the tables of the version before,
which fit each other. A table of many parts is merged into one now and then, unless its
rows never change.

Parts that a merge replaced are removed one version later, when no retry needs them any
more, and only if this object wrote them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from topictally.streaming.folders import hadoop_fs

#: Rows of all parts of a table -> the table's current rows, in the same columns; None: the rows as they are.
Merge = Callable[[DataFrame], DataFrame] | None


class VersionedTables:
    """Tables below ``root``; ``merges`` says by name how the parts of each make up its current rows."""

    def __init__(self, root: str, merges: Mapping[str, Merge], most_parts: int = 16):
        self.root, self.merges, self.most_parts = root.rstrip("/"), dict(merges), most_parts
        self._written: set[str] = set()
        self._replaced: dict[int, list[str]] = {}

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of all published versions, ascending."""
        fs, folder = hadoop_fs(spark, f"{self.root}/published")
        if not fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        return sorted(int(n) for n in names if n.isdigit())

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The newest published version, below ``before`` if given; None without one."""
        return max((v for v in self.versions(spark) if before is None or v < before), default=None)

    def parts(self, spark: SparkSession, version: int | None) -> dict[str, list[str]]:
        """Part folders below ``root`` of each table in a version."""
        if version is None:
            return {}
        return json.loads(spark.read.text(f"{self.root}/published/{version}", wholetext=True).first()[0])

    def _rows(self, spark: SparkSession, name: str, parts: list[str], keys: DataFrame | None = None) -> DataFrame:
        rows, merge = spark.read.parquet(*[f"{self.root}/{p}" for p in parts]), self.merges[name]
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        return rows if merge is None else merge(rows)

    def read(self, spark: SparkSession, version: int | None, keys: DataFrame | None = None) -> dict[str, DataFrame]:
        """The current rows of every table that the version has.

        With ``keys`` only the rows that have one of them: they are picked before the parts are
        merged, so a few keys don't cost a merge of the whole table. The merges must keep rows
        of different keys apart.
        """
        return {name: self._rows(spark, name, parts, keys) for name, parts in self.parts(spark, version).items()}

    def _write(self, rows: DataFrame, name: str, version: int) -> str:
        part = f"{name}/{version}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.root}/{part}")
        self._written.add(part)
        return part

    def publish(self, spark: SparkSession, version: int, changes: Mapping[str, DataFrame], whole: Collection[str] = ()) -> None:
        """Add ``changes`` to the version before ``version`` and publish the result under that number.

        The rows of tables named in ``whole`` replace their table. Publishing a number again,
        as for a retried batch, starts from the same version before it and takes the old one's place.
        """
        tables = self.parts(spark, self.latest(spark, before=version))
        replaced = []
        for name, rows in changes.items():
            before = tables.get(name, [])
            parts = [*([] if name in whole else before), self._write(rows, name, version)]
            if len(parts) > self.most_parts and self.merges[name] is not None:
                parts = [self._write(self._rows(spark, name, parts), name, version)]
            replaced += [p for p in before if p not in parts]
            tables[name] = parts
        self._point(spark, version, json.dumps(tables))
        for v in [v for v in self._replaced if v < version]:
            self._remove(spark, self._replaced.pop(v))
        self._replaced[version] = replaced

    def _point(self, spark: SparkSession, version: int, text: str) -> None:
        """Write the pointer under another name and move it into place in one step."""
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        fs, target = hadoop_fs(spark, f"{self.root}/published/{version}")
        draft = target.suffix(f".{uuid.uuid4().hex[:8]}.draft")
        out = fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        option = jvm.org.apache.hadoop.fs.Options.Rename
        options = spark.sparkContext._gateway.new_array(option, 1)
        options[0] = option.OVERWRITE
        place = fs.makeQualified(target)
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), conf).rename(fs.makeQualified(draft), place, options)

    def _remove(self, spark: SparkSession, parts: list[str]) -> None:
        for part in self._written.intersection(parts):
            fs, folder = hadoop_fs(spark, f"{self.root}/{part}")
            fs.delete(folder, True)
            self._written.discard(part)
