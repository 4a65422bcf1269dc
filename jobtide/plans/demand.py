"""Demand reports for skills, roles and languages."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import demand
from jobtide.sources.tables import JOB_ADS


def skill_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in demand for each skill."""
    return demand.skill_demand_by_month(JOB_ADS.read(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return demand.skill_pairs(JOB_ADS.read(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among the requested skills."""
    return demand.frequent_skill_sets(JOB_ADS.read(spark, data_dir))


def language_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of English-friendly vacancies by role family and city."""
    return demand.language_accessibility(JOB_ADS.read(spark, data_dir))


def role_skill_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare skill demand across the four main role families."""
    return demand.role_skill_profiles(JOB_ADS.read(spark, data_dir))


def role_seniority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare junior and experienced vacancies in each role family."""
    return demand.role_seniority_mix(JOB_ADS.read(spark, data_dir))


def role_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each role family's demand in the latest 90 days with the previous 90 days."""
    return demand.role_growth(JOB_ADS.read(spark, data_dir))


def approx_distinct_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employer counts by role family and month, by family, and overall."""
    return demand.approx_distinct_employers(JOB_ADS.read(spark, data_dir))
