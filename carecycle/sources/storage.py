"""Bronze, silver and gold table storage on plain Parquet.

A table is a folder of committed writes, named by their time. A replacement
(``v=<stamp>``) stands for the whole table; an addition (``part=<stamp>``) adds
rows to what was there. Readers take the newest replacement and every addition
after it, and only writes that Spark committed (their ``_SUCCESS`` marker
exists). A reader therefore never sees a table empty or half-written, a failed
write leaves the table as it was, and a job may read a table and replace it in
the same plan.

Batch jobs and streams write the same way, so each sees the rows of the other.
A write that may be repeated after a failure, such as that of a micro-batch,
carries a label of its own and is made once.

A replacement may be clustered: its rows are dealt into buckets by a key, and the
folder's name ends with their number and the key. Joins and groupings by that key
then read the table bucket by bucket and shuffle none of its rows. To any other
reader of Parquet it is a folder like the others.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _stamp(once: str | None = None) -> str:
    now = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{once or uuid.uuid4().hex[:8]}"


_CLUSTERED = re.compile(r"\.(\d+)-by-(\w+)$")


class TableStore:
    """Tables of one pipeline deployment under ``root`` (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return fs.exists(jpath)

    def _qualified(self, path: str) -> str:
        fs, jpath = self._fs(path)
        return fs.makeQualified(jpath).toString()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _writes(self, layer: str, name: str) -> list[str]:
        """Folder names of a table's committed writes, oldest first."""
        fs, jpath = self._fs(self.path(layer, name))
        if not fs.exists(jpath):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(jpath)
                 if s.isDirectory() and s.getPath().getName().startswith(("v=", "part="))
                 and fs.exists(s.getPath().suffix("/_SUCCESS"))]
        # A clustered write without rows has no file that tells its columns; a plain one follows it.
        names = [n for n in names if not _CLUSTERED.search(n) or len(fs.listStatus(jpath.suffix(f"/{n}"))) > 1]
        return sorted(names, key=lambda n: n.split("=", 1)[1])

    def _live(self, layer: str, name: str) -> list[str]:
        """The newest replacement and the additions after it."""
        writes = self._writes(layer, name)
        replaced = [i for i, w in enumerate(writes) if w.startswith("v=")]
        return writes[replaced[-1]:] if replaced else writes

    def _clustered(self, path: str, key: str, buckets: int) -> DataFrame:
        """The rows of a clustered folder. Only a table entry tells Spark of the buckets; it is dropped at once."""
        entry, schema = f"clustered_{uuid.uuid4().hex}", self.spark.read.parquet(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        location = self._qualified(path).replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {entry} ({columns}) USING parquet "
                       f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
        try:
            return self.spark.table(entry)
        finally:
            self.spark.sql(f"DROP TABLE {entry}")

    def _write(self, df: DataFrame, layer: str, name: str, kind: str, once: str | None) -> str:
        done = [w for w in self._writes(layer, name) if once and w.endswith(f"-{once}")]
        target = f"{self.path(layer, name)}/{done[0] if done else f'{kind}={_stamp(once)}'}"
        if not done:
            df.write.mode("errorifexists").parquet(target, compression="zstd")
        return target

    def publish(self, df: DataFrame, layer: str, name: str, once: str | None = None) -> DataFrame:
        """Replace a table by ``df`` and return it read back; a write labelled ``once`` is not repeated."""
        return self.spark.read.parquet(self._write(df, layer, name, "v", once))

    def publish_clustered(self, df: DataFrame, layer: str, name: str, key: str) -> DataFrame:
        """Replace a table by ``df``, dealt into as many buckets by ``key`` as a shuffle has partitions."""
        buckets, entry = int(self.spark.conf.get("spark.sql.shuffle.partitions")), f"clustered_{uuid.uuid4().hex}"
        target = f"{self.path(layer, name)}/v={_stamp()}.{buckets}-by-{key}"
        (df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("compression", "zstd")
         .option("path", self._qualified(target)).saveAsTable(entry))
        self.spark.sql(f"DROP TABLE {entry}")
        if target.rsplit("/", 1)[1] not in self._writes(layer, name):
            return self.publish(self.spark.createDataFrame([], df.schema), layer, name)
        return self._clustered(target, key, buckets)

    def append(self, df: DataFrame, layer: str, name: str, once: str | None = None) -> None:
        """Add the rows of ``df`` to a table; a write labelled ``once`` is not repeated."""
        self._write(df, layer, name, "part", once)

    def compact(self, layer: str, name: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replace a table's writes so far by ``merge`` of their rows; later additions stay.

        The result takes the place of the newest write it covers, so no other job
        may be in the middle of an addition that began before that one.
        """
        live = self._live(layer, name)
        if len(live) > 1:
            label = live[-1].split("=", 1)[1]
            merge(self.read(layer, name)).write.mode("errorifexists").parquet(
                f"{self.path(layer, name)}/v={label}-merged")

    def versions(self, layer: str, name: str) -> list[str]:
        """Paths of all committed replacements, oldest first."""
        return [f"{self.path(layer, name)}/{w}" for w in self._writes(layer, name) if w.startswith("v=")]

    def read(self, layer: str, name: str, schema=None) -> DataFrame | None:
        """The rows of a table. One never written is None, or has no rows if ``schema`` is given."""
        live = self._live(layer, name)
        if not live:
            return None if schema is None else self.spark.createDataFrame([], schema)
        clustered = _CLUSTERED.search(live[0])
        if clustered and len(live) == 1 and schema is None:
            return self._clustered(f"{self.path(layer, name)}/{live[0]}", clustered[2], int(clustered[1]))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.path(layer, name)}/{w}" for w in live])
