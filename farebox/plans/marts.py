"""Queries for the staged tables, the zone dimension, the fact and monthly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.models import TripModels


def staging_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips: one row per vendor and pickup time, with id and shared names."""
    return TripModels(spark, root).staged_yellow


def staging_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips: one row per vendor and pickup time, with id and shared names."""
    return TripModels(spark, root).staged_green


def staging_zones(spark: SparkSession, root: str) -> DataFrame:
    """Staged zones: the cleaned zone rows unchanged."""
    return TripModels(spark, root).staged_zones


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension: known boroughs, Boro service zones relabelled Green."""
    return TripModels(spark, root).dim_zones


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips of both services with their pickup and dropoff zones."""
    return TripModels(spark, root).fact


def fact_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup zone name, file month and service."""
    return TripModels(spark, root).monthly
