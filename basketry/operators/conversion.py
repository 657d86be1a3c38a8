"""The chance that a session ends in a purchase, learned from the families viewed in it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 10
HELD_OUT, CALIBRATION = 0, 1
WIDTH = 1 << 14
"""Families share so many weights; with more families than that, some share one."""


def viewed_sessions(events: DataFrame) -> DataFrame:
    """Sessions with a view: the distinct ``viewed`` families, their number, and whether a sale followed.

    ``events`` has ``session_id``, ``event_type`` and the ``families`` of each event.  What was
    bought adds nothing to ``viewed``; ``converted`` only says that there was a sale.
    """
    view, sale = F.col("event_type") == "VIEW", F.col("event_type") == "SALE"
    marked = events.where(F.col("session_id").isNotNull() & (view | sale)).select(
        "session_id", sale.alias("sale"), F.explode_outer(F.when(view, F.array_distinct("families"))).alias("family")
    )
    merged = marked.groupBy("session_id").agg(F.collect_set("family").alias("viewed"), F.max("sale").alias("converted"))
    return merged.where(F.size("viewed") > 0)


def fold() -> Column:
    """Fold 0 to ``FOLDS - 1`` of a session."""
    return F.pmod(F.xxhash64("session_id"), F.lit(FOLDS))


def score_conversion(sessions: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Add ``held_out`` and ``score``, the chance of a sale, to sessions with ``viewed`` and ``converted``.

    A logistic regression over the viewed families and their number learns from eight folds of
    the sessions.  A ninth fits how its margins turn into chances.  The last one, marked
    ``held_out``, teaches nothing.  Without both outcomes in both parts, all scores are the share
    of converted sessions among those that teach.
    """
    marked = sessions.withColumns({"_fold": fold(), "_label": F.col("converted").cast("double"), "_size": F.log1p(F.size("viewed").cast("double"))})
    known = marked.where(F.col("_fold") != HELD_OUT)
    counts = known.groupBy((F.col("_fold") == CALIBRATION).alias("calibration"), "converted").count().collect()
    held_out = (F.col("_fold") == HELD_OUT).alias("held_out")
    if len(counts) < 4:
        total = sum(r["count"] for r in counts)
        share = sum(r["count"] for r in counts if r.converted) / total if total else 0.0
        return marked.select(*sessions.columns, held_out, F.lit(share).alias("score"))
    families = HashingTF(inputCol="viewed", outputCol="_families", numFeatures=WIDTH, binary=True)
    inputs = VectorAssembler(inputCols=["_families", "_size"], outputCol="_inputs").transform(families.transform(marked))
    fit = LogisticRegression(featuresCol="_inputs", labelCol="_label", regParam=penalty, maxIter=30, rawPredictionCol="_raw", probabilityCol="_chance", predictionCol="_guess")
    model = fit.fit(inputs.where(~F.col("_fold").isin(HELD_OUT, CALIBRATION)))
    margin = model.transform(inputs).withColumn("_margin", vector_to_array("_raw")[1]).drop("_raw", "_chance", "_guess")
    one = VectorAssembler(inputCols=["_margin"], outputCol="_margins").transform(margin)
    scale = LogisticRegression(featuresCol="_margins", labelCol="_label", rawPredictionCol="_raw", probabilityCol="_chance", predictionCol="_guess")
    calibrated = scale.fit(one.where(F.col("_fold") == CALIBRATION)).transform(one)
    return calibrated.select(*sessions.columns, held_out, vector_to_array("_chance")[1].alias("score"))
