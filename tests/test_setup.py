"""The first load and the rain model."""

from pyspark.sql import functions as F

from meteolake.operators.rain_model import pattern_chances
from meteolake.queries import blocks, quality


def test_first_load_fills_the_refined_zone(spark, sf_small):
    rows = blocks.initial_load(spark, sf_small).collect()
    assert rows and len({r["fecha"] for r in rows}) == len(rows)
    assert any(r["avg_temp_a"] is not None for r in rows)


def test_rain_model_beats_the_last_forecast(spark, sf_small):
    scored = quality.rain_probability_model(spark, sf_small)
    assert scored.where("p_rain is null or p_rain not between 0 and 1").isEmpty()
    error = F.avg((F.col("p_rain") - F.col("rained").cast("int")) ** 2)
    trusted = blocks.Tables(spark, sf_small).trusted().where("fecha >= '2024-03-01'")
    plain = trusted.agg(F.avg(((F.col("rain_previous_day1") > 0) != (F.col("rain") > 0)).cast("int"))).first()[0]
    assert scored.agg(error).first()[0] <= plain


def test_rain_chances_without_or_with_one_outcome():
    assert set(pattern_chances({}).values()) == {0.5}
    assert set(pattern_chances({"1000000": (9, 9)}).values()) == {1.0}
    assert set(pattern_chances({"0000001": (0, 4)}).values()) == {0.0}
