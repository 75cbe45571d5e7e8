"""Queries that train a model on the readings and apply it."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.models.fault_findings import classify_faults
from gridtide.models.forecast import backtest_forecast
from gridtide.models.load_shapes import cluster_load_shapes
from gridtide.models.meter_faults import score_meter_faults
from gridtide.models.regions import fit_power_centres
from gridtide.models.size_law import expected_power
from gridtide.sources.tables import read_table, read_usable_readings


def load_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into eight geographic regions with power-weighted centroids."""
    cities = read_table(spark, data_dir, "cities")
    return fit_power_centres(read_usable_readings(spark, data_dir), cities)


def city_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each city's power from its population and area, alongside the actual value."""
    cities = read_table(spark, data_dir, "cities")
    return expected_power(read_usable_readings(spark, data_dir), cities)


def city_power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each city's forecast, holding out the last complete five-minute period."""
    return backtest_forecast(read_usable_readings(spark, data_dir))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters with similar load curves."""
    return cluster_load_shapes(read_usable_readings(spark, data_dir))


def meter_fault_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each audited minute's finding with a classifier trained on inspection reports."""
    table_names = ("audited_readings", "meter_inspections")
    return classify_faults(*(read_table(spark, data_dir, name) for name in table_names))


def meter_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city's minutes and reporting gaps for meter faults, with a reason per score."""
    raw_readings = read_table(spark, data_dir, "meter_readings")
    return score_meter_faults(raw_readings, read_table(spark, data_dir, "cities"))
