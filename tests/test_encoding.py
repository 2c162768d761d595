from pyspark.sql import functions as F

from panelcast.operators.encoding import (
    ALPHABETICAL,
    FREQUENCY,
    encode,
    fit_dictionary,
    indicator_columns,
    with_indicators,
)


def _keys(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "district string")


def test_alphabetical_codes_follow_code_points(spark):
    d = fit_dictionary(_keys(spark, ["b", "b", "c", "a", "Z"]), "district", ALPHABETICAL)
    assert {r["district"]: r["code"] for r in d.collect()} == {"Z": 0, "a": 1, "b": 2, "c": 3}


def test_frequency_codes_break_ties_by_code_points(spark):
    d = fit_dictionary(_keys(spark, ["b", "b", "c", "a", "Z"]), "district", FREQUENCY)
    assert {r["district"]: r["code"] for r in d.collect()} == {"b": 0, "Z": 1, "a": 2, "c": 3}


def test_null_keys_are_not_a_category(spark):
    d = fit_dictionary(_keys(spark, ["a", None, "a"]), "district", ALPHABETICAL)
    assert d.count() == 1


def test_unseen_values_get_the_reserved_code(spark):
    d = fit_dictionary(_keys(spark, ["b", "b", "c", "a", "Z"]), "district", ALPHABETICAL)
    new = encode(_keys(spark, ["a", "unseen"]), d, "district", "code", unseen_code=4)
    assert {r["district"]: r["code"] for r in new.collect()} == {"a": 1, "unseen": 4}


def test_indicators_are_read_by_name(spark):
    keys = [f"k {i}" for i in range(100_000)]
    df = spark.range(100_000).select(F.concat(F.lit("k "), "id").alias("district"))
    coded = with_indicators(df, fit_dictionary(df, "district", ALPHABETICAL))
    assert len(coded.schema["indicators"].metadata["ml_attr"]["attrs"]["binary"]) == len(keys)
    chosen = indicator_columns(coded, ["district_k 99999", "district_k 7"]).drop("indicators")
    totals = chosen.groupBy("district_k 99999", "district_k 7").agg(F.count("*"), F.min("district")).collect()
    assert {tuple(r)[:3] for r in totals} == {(0, 0, 99_998), (1, 0, 1), (0, 1, 1)}
    assert {r[3] for r in totals if r[2] == 1} == {"k 99999", "k 7"}


def test_a_value_without_a_code_has_no_indicators(spark):
    dictionary = fit_dictionary(_keys(spark, ["a", "b"]), "district", ALPHABETICAL)
    rows = with_indicators(_keys(spark, ["b", "new", None]), dictionary).collect()
    assert {r["district"]: r["indicators"] and list(r["indicators"].toArray()) for r in rows} == {"b": [0, 1], "new": None, None: None}


def test_many_districts_rank_like_a_sort(spark):
    keys = [f"k{i:05d}" for i in range(6000)]
    d = fit_dictionary(_keys(spark, keys[::-1]), "district", ALPHABETICAL)
    assert {r["district"]: r["code"] for r in d.collect()} == {k: i for i, k in enumerate(keys)}
