"""Mergeable session state and a versioned table that stores it.

A session's merged row depends on two things only: the least of its rows (day, user,
type) and the set of families over all its rows.  Both merge by ``min`` and set union,
which are associative, commutative and idempotent, so partial states of the same session
built from any split of the log, in any order, with re-sent copies, merge to the state of
the whole log.  That makes the sessions table maintainable batch by batch: merge each
batch's partial states into the stored ones.

Stored state lives in a ``VersionedTable``: each committed version is a Parquet folder
``v=<n>`` plus a row in an append-only commit log.  A version becomes visible only once
its log row is written, so a job that dies mid-write leaves the last committed version
current, and writing a version again (after a restart) is harmless.  A version holds only the
rows that its batch changed, so a small batch costs little however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STATE = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField(
            "least",
            T.StructType(
                [
                    T.StructField("day", T.StringType()),
                    T.StructField("user_id", T.StringType()),
                    T.StructField("event_type", T.StringType()),
                ]
            ),
        ),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)

# ``before`` is the state that the last batch found, ``touched`` whether it had rows of the session.
STATE_SCHEMA = T.StructType([*_STATE.fields, T.StructField("before", T.StructType(_STATE.fields[1:])), T.StructField("touched", T.BooleanType())])

_LOG_SCHEMA = "version bigint, batch_id bigint, source string"


def merge_states(stored: DataFrame, partials: DataFrame) -> DataFrame:
    """Merge a batch's partial states into the stored ones: least of the least rows, union of the families.

    Both have one row a session, so this is a join: stored lists are neither taken apart nor
    collected again, and a session that the batch leaves alone passes as it is.
    """
    old = stored.select("session_id", F.struct("least", "items").alias("old"))
    new = partials.select("session_id", F.struct("least", "items").alias("new"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return old.join(new, "session_id", "full").select(
        "session_id",
        F.least("old.least", "new.least").alias("least"),
        F.when(both, F.sort_array(F.array_union("old.items", "new.items"))).otherwise(F.coalesce("old.items", "new.items")).alias("items"),
        F.when(both, F.col("old")).alias("before"),
        F.col("new").isNotNull().alias("touched"),
    )


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet folder, or no rows if it does not exist yet.  Any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


WHOLE_EVERY = 16
"""After so many versions of changes the whole table is written, so reading it never takes more."""


def latest(key: str, value: str) -> Callable[[DataFrame], DataFrame]:
    """Merges versions by keeping each key's row of the last one; a row without ``value`` removes its key."""
    newest_first = Window.partitionBy(key).orderBy(F.desc("v"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.withColumn("place", F.row_number().over(newest_first)).where((F.col("place") == 1) & F.col(value).isNotNull())

    return merge


def total(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merges versions by adding up the signed counts of ``sessions``; a key that comes to zero is gone."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum("sessions").alias("sessions")).where(F.col("sessions") > 0)


class VersionedTable:
    """A table kept as numbered versions, with an append-only commit log.

    With ``merge``, a version holds changed rows, and ``merge`` makes the table of the rows of
    all versions, told apart by their number ``v``.  Without it, a version is the whole table.

    ``stage`` writes the next version's files; ``publish`` appends its row to the log,
    which is the commit point.  One writer owns a table at a time; it reads the log once
    and then tracks the head itself.

    A table with a ``leader`` has no log: its version is the leader's, so publishing the
    leader makes the staged versions of both current at once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, leader: VersionedTable | None = None,
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.leader = leader
        self.merge = merge
        self._head: tuple[int, int, str] | None = None
        self._head_read = False
        self._staged: int | None = None

    def last(self) -> tuple[int, int, str] | None:
        """``(version, batch_id, source)`` of the last committed version, or None."""
        if self.leader is not None:
            return self.leader.last()
        if not self._head_read:
            log = read_if_present(self.spark, f"{self.path}/_commits", _LOG_SCHEMA)
            row = log.orderBy(F.col("version").desc()).limit(1).collect()
            self._head = (int(row[0]["version"]), int(row[0]["batch_id"]), row[0]["source"] or "") if row else None
            self._head_read = True
        return self._head

    def _read(self, version: int, folder: str = "") -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}v={version}")

    def _table(self, version: int, among: DataFrame | None = None) -> DataFrame:
        """The table as of a version; ``among`` names the keys wanted, so only their rows are merged."""
        rows = self._read(version)
        columns = rows.columns
        if self.merge is not None:
            # The last whole table before this version, if any, stands for all up to it.
            first = max(0, (version - 1) // WHOLE_EVERY * WHOLE_EVERY)
            rows = rows.withColumn("v", F.lit(version))
            for v in range(first, version):
                part = self._read(v, "whole/" if v == first > 0 else "")
                rows = rows.unionByName(part.withColumn("v", F.lit(v)))
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi")
        return rows if self.merge is None else self.merge(rows).select(*columns)

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """The table as last committed, or an empty one with the schema; ``among`` limits it to some keys."""
        last = self.last()
        if last is None:
            # The limit tells the optimizer that there are no rows, which spares a first batch its joins.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._table(last[0], among)

    def staged(self, among: DataFrame | None = None) -> DataFrame:
        """The table as it will be once the staged version is published."""
        if self._staged is None:
            raise RuntimeError("nothing staged")
        return self._table(self._staged, among)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version, not yet visible; returns the written data."""
        last = self.last()
        version = 0 if last is None else last[0] + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self._staged = version
        if self.merge is not None and version > 0 and version % WHOLE_EVERY == 0:
            self._table(version).write.mode("overwrite").parquet(f"{self.path}/whole/v={version}")
        return self._read(version)

    def publish(self, batch_id: int, source: str = "") -> None:
        """Make the staged version current, recording the batch it holds and where that came from."""
        version = self._staged
        if version is None:
            raise RuntimeError("nothing staged")
        self.spark.createDataFrame([(version, batch_id, source)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_commits"
        )
        self._head = (version, batch_id, source)
        self._staged = None

    def commit(self, df: DataFrame, batch_id: int, source: str = "") -> DataFrame:
        """Stage and publish in one step."""
        written = self.stage(df)
        self.publish(batch_id, source)
        return written

    def done(self, batch_id: int, source: str = "") -> bool:
        """Whether this batch of the source, or a later one, is already committed.

        Another source counts its batches anew, so its ids say nothing about this one's.
        """
        last = self.last()
        return last is not None and last[2] == source and last[1] >= batch_id
