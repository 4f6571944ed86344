"""Published tables: each write is a new immutable version, visible once committed.

Without a transactional table format, a table here is a folder of versions,
``<root>/<name>/v=<sequence>.<kind>``. Spark's file committer writes ``_SUCCESS`` into a
version only when its job commits, and readers take only committed versions, so an
interrupted or failed write is never seen and the previous content stays readable.
A table may be split into slots (a partition column, e.g. the fact's year and ticker bucket):
a ``full`` version replaces every slot, a ``part`` version replaces only chosen ones, and
also empties a slot that has no rows any more. Beside a part stands a list of the version that
holds each slot (``r=<sequence>.part.json``), so a read looks up the newest committed version
alone, however many there are. Versions of several tables that belong
to one build carry its name (``v=<sequence>.<kind>.<build>``) and become current together, when
the build is committed. Old versions are left in place for
audit and time travel; retention is an operator's decision.
"""

from __future__ import annotations

import functools
import json
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SLOT = "slot"
SCHEMA_FILE = "_schema.json"
BUILDS = "_builds"


class TableStore:
    """Versioned tables below ``root`` (a folder every executor can reach).

    What a store with a ``build`` writes is seen by that store alone until ``commit_build``.
    """

    def __init__(self, spark: SparkSession, root: str, build: str | None = None):
        self.spark = spark
        self.build = build
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # File-system helpers (Hadoop API, so HDFS, object stores and local disks all work).
    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))]

    def _layout(self, name: str) -> tuple[str, dict[str, str]] | None:
        """The full version of ``name``, and the version of each slot replaced since then."""
        base = f"{self.root}/{name}"
        for child in sorted(self._children(base), reverse=True):
            if not child.startswith("v="):
                continue
            _, kind, *build = child.split(".")
            if self._exists(f"{base}/{child}/_SUCCESS") and all(map(self._is_current, build)):
                if kind == "full":
                    return child, {}
                layout = json.loads(self._read_text(self._layout_file(f"{base}/{child}")))
                return layout["full"], layout["slots"]
        return None

    def versions(self, name: str) -> list[str]:
        """Committed versions that ``name`` is read from now, oldest first."""
        full, held = self._layout(name) or (None, {})
        return sorted({full, *held.values()}) if full else []

    def exists(self, name: str) -> bool:
        return self._layout(name) is not None

    def _is_current(self, build: str) -> bool:
        return build == self.build or self._exists(f"{self.root}/{BUILDS}/{build}")

    def commit_build(self) -> None:
        """Make all versions of this store's build current, by creating one file."""
        self._write_text(f"{self.root}/{BUILDS}/{self.build}", "")

    def _new_path(self, name: str, kind: str) -> str:
        build = f".{self.build}" if self.build else ""
        return f"{self.root}/{name}/v={time.time_ns():020d}.{kind}{build}"

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str | None:
        if not self._exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def _record_schema(self, df: DataFrame, path: str, slotted: bool) -> None:
        """Keep the written schema beside the data, so an empty version reads back typed."""
        fields = [f for f in df.schema.fields if f.name != SLOT]
        if slotted:
            fields.append(StructField(SLOT, StringType()))
        self._write_text(f"{path}/{SCHEMA_FILE}", StructType(fields).json())

    def publish(self, df: DataFrame, name: str, slot: str | None = None, gathered: bool = False) -> str:
        """Write ``df`` as the new full version of ``name``, optionally split by ``slot``.

        Rows that are ``gathered`` lie in few partitions per slot and are written from there.
        """
        path = self._new_path(name, "full")
        if slot:
            self._write_slots(df, slot, path, gathered)
        else:
            df.write.mode("errorifexists").parquet(path)
        self._record_schema(df, path, slot is not None)
        return path

    def create_if_absent(self, name: str, empty: DataFrame, slot: str | None = None) -> None:
        """Publish ``empty`` (a typed, empty frame) when ``name`` has no version yet."""
        if not self.exists(name):
            self.publish(empty.limit(0), name, slot=slot)

    def replace_slots(self, df: DataFrame, name: str, slot: str, replaced: list[str],
                      gathered: bool = False) -> str:
        """Write a partial version that replaces the slots ``replaced``, also by nothing.

        ``df`` may hold rows of these slots only; ``gathered`` is as for ``publish``.
        """
        layout = self._layout(name)
        if layout is None:
            raise FileNotFoundError(f"no committed version of {name}")
        path = self._new_path(name, "part")
        held = layout[1] | dict.fromkeys(replaced, path.rpartition("/")[2])
        self._write_text(self._layout_file(path), json.dumps({"full": layout[0], "slots": held}))
        self._write_slots(df, slot, path, gathered)
        self._record_schema(df, path, slotted=True)
        return path

    @staticmethod
    def _layout_file(path: str) -> str:
        folder, _, version = path.rpartition("/v=")
        return f"{folder}/r={version}.json"

    @staticmethod
    def _write_slots(df: DataFrame, slot: str, path: str, gathered: bool) -> None:
        """One folder per slot value. The rebalance hint lets AQE size the write tasks by
        the advisory partition size, so a large slot is split over several tasks and small
        slots share one, instead of every task writing a small file into every slot."""
        df = df.withColumn(SLOT, F.col(slot).cast("string"))
        df = df if gathered else df.hint("rebalance", SLOT)
        df.write.mode("errorifexists").partitionBy(SLOT).parquet(path)

    def read(self, name: str, slots: list[str] | None = None) -> DataFrame:
        """The current content of ``name`` (only the given slots, when asked).

        Slots are folders, so the files of other slots are not touched.
        """
        layout = self._layout(name)
        if layout is None:
            raise FileNotFoundError(f"no committed version of {name}")
        full, held = layout
        base = f"{self.root}/{name}"
        newest = max([full, *held.values()])
        schema = StructType.fromJson(json.loads(self._read_text(f"{base}/{newest}/{SCHEMA_FILE}")))
        reader = self.spark.read.schema(schema)
        if SLOT not in schema.names:
            return reader.parquet(f"{base}/{full}")
        if slots is None:
            wanted = {full: f"{SLOT} IS NULL OR NOT {_one_of(held)}"}
        else:
            wanted = {full: _one_of(set(slots) - set(held))}
        for version in sorted(set(held.values())):
            own = {s for s, v in held.items() if v == version and (slots is None or s in slots)}
            if own:
                wanted[version] = _one_of(own)
        parts = [reader.parquet(f"{base}/{version}").where(rows).drop(SLOT)
                 for version, rows in wanted.items()]
        return functools.reduce(DataFrame.unionByName, parts)


def _one_of(slots: Iterable[str]) -> str:
    """SQL condition that a row's slot is one of ``slots``."""
    names = ", ".join("'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'" for s in sorted(slots))
    return f"{SLOT} IN ({names})" if names else "false"
