"""From log rows to events, event family lists and merged family sessions.

An *event* is a distinct log line: equal day, user, session, raw product text and type,
whatever its arrival time.  Each event's products become their catalog families; each
session then merges its events into one basket of distinct families, taking day, user
and type from its least event.

Shuffle plan: a session's distinct families and least row do not change with repeated rows,
so the log is not deduplicated for them.  Each row's products become families (a broadcast
join when the catalog is small) and are shuffled once, on ``session_id``; product text never
is.  Baskets that keep repeats need every event's own family list, which takes a shuffle on
the event key first.  Every aggregation is partial before its exchange, so a session or user
holding a large share of the rows is pre-reduced on the map side instead of landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.lists import split_tokens
from basketry.operators.validate import product_tokens

EVENT_KEY = ["day", "user_id", "session_id", "products", "event_type"]
SESSION_COLUMNS = ["day", "user_id", "session_id", "items", "event_type"]


def distinct_events(valid: DataFrame, with_arrival: bool = True) -> DataFrame:
    """One row per distinct event; ``arrived_at`` is the earliest arrival of its copies."""
    if with_arrival:
        return valid.groupBy(*EVENT_KEY).agg(F.min("arrived_at").alias("arrived_at"))
    return valid.select(*EVENT_KEY).distinct()


def event_product_families(events: DataFrame, catalog_pairs: DataFrame, keys: list[str] = EVENT_KEY) -> DataFrame:
    """One row per distinct (event, product token, family).

    A product repeated in one event counts once, a product under two families gives two
    rows, and products missing from the catalog give none.
    """
    products = events.select(*keys, F.explode(F.array_distinct(product_tokens(F.col("products")))).alias("product_id"))
    return products.join(catalog_pairs, "product_id").select(*keys, "product_id", "family_id")


def event_family_lists(product_families: DataFrame, keys: list[str] = EVENT_KEY) -> DataFrame:
    """Each event's families, sorted by code point, repeats kept (one per product)."""
    return product_families.groupBy(*keys).agg(F.sort_array(F.collect_list("family_id")).alias("families"))


def log_family_lists(valid: DataFrame, catalog_pairs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The family list of every distinct event of the log.

    A digest stands for the product text, so the rows of a long order's products do not
    each carry the whole order.  ``extra`` names further key columns, such as a batch number.
    """
    keys = ["day", "user_id", "session_id", "event_type", "digest", *extra]
    events = valid.withColumn("digest", F.sha2("products", 256)).groupBy(*keys).agg(F.first("products").alias("products"))
    return event_family_lists(event_product_families(events, catalog_pairs, keys), keys)


def session_states(valid: DataFrame, catalog_pairs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each session's ``least`` row (day, user, type) and ``items``, the families of all its rows.

    Only rows with a product of the catalog count.  ``extra`` names further key columns, such
    as a batch number.
    """
    row = F.struct("day", "user_id", "event_type").alias("row")
    products = valid.select("session_id", *extra, row, F.explode(F.array_distinct(product_tokens(F.col("products")))).alias("product_id"))
    return products.join(catalog_pairs, "product_id").groupBy("session_id", *extra).agg(
        F.min("row").alias("least"), F.sort_array(F.collect_set("family_id")).alias("items")
    )


def sessions_from_states(states: DataFrame) -> DataFrame:
    """The sessions table that session states describe."""
    return states.select("least.day", "least.user_id", "session_id", "items", "least.event_type")


def merge_sessions(lines: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Merge rows of ``(day, user_id, session_id, event_type, families)`` into sessions.

    ``items`` are the distinct families over all rows of a session, sorted by code point,
    compared exactly.  Day, user and type come from the least row in the order
    (day, user_id, event_type, sorted family list).  With ``keep_repeats`` the least
    row's list keeps its repeats and the other rows add each missing family once.

    The least row travels on the first exploded family of each row only, so the
    aggregation buffer per session stays one row plus a set of families.
    """
    row = F.struct("day", "user_id", "event_type", "families").alias("row")
    exploded = lines.select(
        "session_id", row, F.posexplode_outer(F.array_distinct("families")).alias("pos", "family")
    ).select(
        "session_id",
        F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.col("row")).alias("row"),
        "family",
    )
    merged = exploded.groupBy("session_id").agg(
        F.min("row").alias("least"), F.collect_set("family").alias("all_items")
    )
    if keep_repeats:
        items = F.sort_array(
            F.concat(F.col("least.families"), F.array_except("all_items", "least.families"))
        )
    else:
        items = F.sort_array("all_items")
    return merged.select(
        F.col("least.day").alias("day"),
        F.col("least.user_id").alias("user_id"),
        "session_id",
        items.alias("items"),
        F.col("least.event_type").alias("event_type"),
    )


def family_sessions(
    valid: DataFrame,
    catalog_pairs: DataFrame,
    event_type: str | None = None,
    keep_repeats: bool = False,
) -> DataFrame:
    """Parsed log rows and catalog pairs to one family basket per session.

    ``event_type`` keeps only rows of exactly that type before the merge, so the other
    type's rows add nothing.  Sessions left without a known product get no row.
    """
    if event_type is not None:
        valid = valid.where(F.col("event_type") == event_type)
    if keep_repeats:
        return merge_sessions(log_family_lists(valid, catalog_pairs), keep_repeats=True)
    return sessions_from_states(session_states(valid, catalog_pairs))


def session_lines_families(session_lines: DataFrame) -> DataFrame:
    """Archived session lines with their ``;`` family lists split, trimmed and sorted."""
    return session_lines.select(
        "day",
        "user_id",
        "session_id",
        "event_type",
        F.sort_array(split_tokens(F.col("families"), ";")).alias("families"),
    )


def remerge_sessions(session_lines: DataFrame) -> DataFrame:
    """Merge the lines of an archived sessions file into one row per session.

    A session whose lines hold no family keeps an empty list.  Merging the output again
    gives the same rows.
    """
    return merge_sessions(session_lines_families(session_lines))


def sessions_as_lines(sessions: DataFrame) -> DataFrame:
    """Sessions in the row shape ``merge_sessions`` takes, so merged tables can be merged again."""
    return sessions.select("day", "user_id", "session_id", "event_type", F.col("items").alias("families"))
