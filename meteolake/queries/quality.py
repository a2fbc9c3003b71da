"""Named queries that report on data quality and forecast skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import coverage, monthly, rain_model, skill
from meteolake.queries.common import Tables


def forecast_lead_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, family and lead: mean absolute error and bias of earlier runs."""
    return skill.lead_error(Tables(spark, tables_dir).trusted())


def forecast_lead_error_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, city and lead: temperature forecast error."""
    return skill.lead_error_daily(Tables(spark, tables_dir).trusted())


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and city: approximate 10th, 50th and 90th temperature percentiles."""
    return skill.temperature_quantiles(Tables(spark, tables_dir).trusted())


def lead_blend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: least-squares weights of the five earlier temperature runs."""
    return skill.lead_blend_regression(Tables(spark, tables_dir).trusted())


def monthly_weather_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month: temperatures, strongest wind, rain and the wettest day."""
    return monthly.monthly_weather(Tables(spark, tables_dir).trusted())


def rain_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of rain a day ahead for every hour from March on, learnt from the hours before."""
    return rain_model.rain_probability(Tables(spark, tables_dir).trusted())


def hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day of the raw zone: hours present, complete, padded and repeated."""
    return coverage.hourly_coverage(Tables(spark, tables_dir).raw_lines)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files that landed more than a day after their day ended."""
    return coverage.late_files(Tables(spark, tables_dir).raw_lines)


def approx_distinct_station_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city directory: data lines and approximate distinct station-hours."""
    return coverage.distinct_station_hours(Tables(spark, tables_dir).raw_lines)
