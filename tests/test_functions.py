import random

import numpy as np
from pyspark.sql import functions as F

from basketry.functions.lists import parse_decimal, parse_int_list, render_double, render_int_list, split_tokens


def test_render_double_is_shortest_round_trip_without_exponent(spark):
    rng = random.Random(3)
    values = [75.0, 100 * (4 / 6), 2e-3, 1e-5, 1.5e-4, 1e7, 123456789.125, -1.5e-7, 1e22, 0.0, 100.0, 150.0]
    values += [100 * (rng.randint(1, 999) / rng.randint(1, 99999)) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    for row in df.select("d", render_double(F.col("d")).alias("s")).collect():
        assert row.s == np.format_float_positional(row.d, unique=True, trim="0"), row
        assert float(row.s) == row.d
        assert "E" not in row.s and "." in row.s


def test_worked_confidence_prints_as_the_miner_wrote_it(spark):
    row = spark.range(1).select(render_double(F.lit(100.0) * (F.lit(4).cast("bigint") / F.lit(6).cast("bigint"))).alias("s")).first()
    assert row.s == "66.66666666666666"


def test_int_lists_parse_sorted_and_reject_malformed(spark):
    cases = [("[1, 2]", [1, 2]), ("[2,1]", [1, 2]), ("[ 7 ]", [7]), ("[5, 7, 7]", [5, 7, 7]), ("[]", None),
             ("[1,,2]", None), ("[1, x]", None), ("1, 2", None), ("[99999999999999999999]", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_int_list(F.col("t")).alias("p")).collect()}
    assert got == {t: p for t, p in cases}


def test_render_int_list_matches_line_format(spark):
    row = spark.createDataFrame([([2, 10],)], "a array<bigint>").select(render_int_list(F.col("a")).alias("s")).first()
    assert row.s == "[2, 10]"


def test_decimal_parsing_rejects_nan_empty_and_overflow(spark):
    df = spark.createDataFrame([("41.2",), ("NaN",), ("",), ("1e400",), ("75",), ("Infinity",)], "c string")
    got = [r.x for r in df.select(parse_decimal(F.col("c")).alias("x")).collect()]
    assert got == [41.2, None, None, None, 75.0, None]


def test_split_tokens_drops_empty_and_trims(spark):
    # Made-up product lists with the separators the shop's files use.
    df = spark.createDataFrame([("p-1,p-2,",), ("p-1, p-2,,p-3",), ("",), (None,)], "p string")
    got = [r.t for r in df.select(split_tokens("p", ",").alias("t")).collect()]
    assert got == [["p-1", "p-2"], ["p-1", "p-2", "p-3"], [], None]
