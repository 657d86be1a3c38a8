"""Keep sessions and the tables derived from them current as log rows arrive in batches.

``LogMaintainer.apply(rows, batch_id)`` merges one batch of raw log rows into the stored
tables.  It runs identically for a micro-batch of a Structured Streaming query
(``foreachBatch``) and for an explicit upsert of a batch table.

Per batch:

1. Validate the rows; malformed ones (and, with an allowed lateness, late ones) are
   written to per-batch quarantine folders.
2. Build partial session states of the batch and merge them with the stored states of the
   same sessions.  Here as in every table, only changed rows are written.
3. Derive the changes of the other tables from the sessions the batch touched only:
   * ``purchases`` counts, per user and family, the sale sessions holding the family;
     touched sessions subtract their old contribution and add their new one, so a
     session whose merged type or user changes moves its families correctly;
   * ``history`` is rebuilt for the users whose purchases changed;
   * ``recommendations`` are rebuilt for those users against a fixed rule set;
   * ``support`` counts sessions per family and per family pair; a session never loses a
     family, so only the families new to it are counted.
4. Publish all tables together, by one record that also names the batch.  After a stop
   before it, nothing of the batch is visible and it is applied again; a batch replayed after
   it is skipped, and re-sent rows merge to the same state: nothing is lost or counted twice.
"""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.recommend import recommend
from basketry.operators.reports import with_lateness
from basketry.operators.sessions import session_states, sessions_from_states
from basketry.operators.validate import parse_shop_log
from basketry.runtime import Scratch
from basketry.sources.tables import SHOP_LOG_SCHEMA
from basketry.streaming.state import (
    STATE_SCHEMA,
    VersionedTable,
    latest,
    merge_states,
    read_if_present,
    total,
)

PURCHASES_SCHEMA = "user_id string, item string, sessions bigint"
HISTORY_SCHEMA = "user_id string, items array<string>"
RECOMMENDATIONS_SCHEMA = "user_id string, items array<string>"
SUPPORT_SCHEMA = "itemset array<string>, sessions bigint"

TABLES = ("purchases", "history", "recommendations", "support")


def _contributions(state: DataFrame, sign: int) -> DataFrame:
    """Signed per-(user, family) sale-session counts of some session states."""
    sales = state.where(F.col("least.event_type") == "SALE")
    return sales.select(
        F.col("least.user_id").alias("user_id"), F.explode("items").alias("item"), F.lit(sign).cast("bigint").alias("sessions")
    )


def support_added(states: DataFrame) -> DataFrame:
    """How many more sessions hold each family and family pair, after a batch changed these states.

    Merging only ever adds families to a session, so nothing is taken off a count: a session
    adds its new families, and their pairs with each other and with those it had.
    """
    had = F.coalesce("before.items", F.array().cast("array<string>"))
    grown = states.select(had.alias("had"), F.array_except("items", had).alias("added")).where(F.size("added") > 0)
    single = grown.select(F.explode("added").alias("a")).select(F.array("a").alias("itemset"))
    rest = F.slice("added", F.col("pos") + 2, F.size("added"))
    pairs = grown.select("had", "added", F.posexplode("added").alias("pos", "a")).select("a", F.explode(F.concat("had", rest)).alias("b"))
    pairs = pairs.select(F.array(F.least("a", "b"), F.greatest("a", "b")).alias("itemset"))
    return single.unionByName(pairs).groupBy("itemset").agg(F.count(F.lit(1)).alias("sessions"))


def _changed_counts(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """What some sessions' old (negative) and new contributions change in a count table."""
    return old.unionByName(new).groupBy(*keys).agg(F.sum("sessions").alias("sessions")).where(F.col("sessions") != 0)


class LogMaintainer:
    """Stored sessions plus, optionally, purchases, histories, recommendations and support."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_pairs: DataFrame,
        tables: tuple[str, ...] = (),
        rules: DataFrame | None = None,
        exclude_purchased: bool = False,
        allowed_lateness_hours: float | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog_pairs
        self.tables = tuple(tables)
        if "recommendations" in self.tables:
            if rules is None:
                raise ValueError("recommendations need a rule set")
            if "history" not in self.tables:
                self.tables += ("history",)
        if "history" in self.tables and "purchases" not in self.tables:
            self.tables += ("purchases",)
        self.rules = rules
        self.exclude_purchased = exclude_purchased
        self.lateness = allowed_lateness_hours
        self.state = VersionedTable(spark, f"{self.root}/session_state", STATE_SCHEMA, merge=latest("session_id", "items"))
        kinds = {
            "purchases": (PURCHASES_SCHEMA, total("user_id", "item")),
            "history": (HISTORY_SCHEMA, latest("user_id", "items")),
            "recommendations": (RECOMMENDATIONS_SCHEMA, latest("user_id", "items")),
            "support": (SUPPORT_SCHEMA, total("itemset")),
        }
        self.stores = {t: VersionedTable(spark, f"{self.root}/{t}", kinds[t][0], self.state, kinds[t][1]) for t in self.tables}

    # -- reading the maintained tables

    def sessions(self) -> DataFrame:
        return sessions_from_states(self.state.current())

    def table(self, name: str) -> DataFrame:
        return self.stores[name].current()

    def quarantine(self) -> DataFrame:
        return self._side_rows("quarantine")

    def late_rows(self) -> DataFrame:
        return self._side_rows("late")

    def _side_rows(self, name: str) -> DataFrame:
        return read_if_present(self.spark, f"{self.root}/{name}/batch=*", SHOP_LOG_SCHEMA)

    # -- applying a batch

    def apply(self, rows: DataFrame, batch_id: int, source: str = "") -> None:
        """Merge one batch of raw log rows into every maintained table (idempotent per source and id).

        All tables become current together, when the session state is published.
        """
        if self.state.done(batch_id, source):
            return
        scratch = Scratch(self.spark, f"batch-{batch_id}")
        rows = rows.select(*SHOP_LOG_SCHEMA.fieldNames())
        if self.lateness is not None:
            flagged = with_lateness(rows, self.lateness)
            flagged = scratch.materialize(flagged, "flagged")
            flagged.where("late").select(*SHOP_LOG_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
                f"{self.root}/late/batch={source}{batch_id}"
            )
            rows = flagged.where(~F.col("late")).select(*SHOP_LOG_SCHEMA.fieldNames())
        valid, quarantine = parse_shop_log(rows)
        quarantine.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={source}{batch_id}")

        partials = scratch.materialize(session_states(valid, self.catalog), "partials")
        new = self.state.stage(merge_states(self.state.current(partials.select("session_id")), partials))
        old = new.where("before is not null").select("before.*")

        if "purchases" in self.tables:
            delta = _changed_counts(_contributions(old, -1), _contributions(new, 1), ["user_id", "item"])
            affected = scratch.materialize(self.stores["purchases"].stage(delta).select("user_id").distinct(), "affected-users")
            if "history" in self.tables:
                purchases = self.stores["purchases"].staged(affected)
                rebuilt = purchases.groupBy("user_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
                # Users left without purchases get a row without items, which removes them.
                rebuilt = self.stores["history"].stage(affected.join(rebuilt, "user_id", "left"))
                if "recommendations" in self.tables:
                    fresh = recommend(rebuilt.where("items is not null"), self.rules, self.exclude_purchased)
                    self.stores["recommendations"].stage(affected.join(fresh, "user_id", "left"))
        if "support" in self.tables:
            self.stores["support"].stage(support_added(new))
        self.state.publish(batch_id, source)


def run_log_stream(
    spark: SparkSession,
    source_glob: str,
    maintainer: LogMaintainer,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Process every log file present under ``source_glob`` as a stream, then stop.

    The query's checkpoint records which files were consumed; running again with the
    same checkpoint continues with files that arrived since, and a batch interrupted
    before its commit is replayed and merged idempotently.
    """
    stream = (
        spark.readStream.schema(SHOP_LOG_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_glob)
    )
    started = Event()

    def apply(df: DataFrame, batch_id: int) -> None:
        started.wait()
        # The query's id lives in its checkpoint; with a new checkpoint, batch ids start at 0 again.
        maintainer.apply(df, batch_id, f"{query.id}-")

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    started.set()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
