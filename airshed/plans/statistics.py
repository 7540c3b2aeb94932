"""Data profiling and descriptive statistics queries over the readings."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.exploration import explore
from airshed.operators import correlation, distribution, episodes, profile
from airshed.operators.observations import real_rows
from airshed.operators.ordering import add_global_row_number
from airshed.operators.series import POSITION
from airshed.plans.views import load_all_series, load_current_rows, load_real_series
from airshed.schema import KEY, POLLUTANTS, WEATHER
from airshed.sources.inputs import read_input
from airshed.workspace import Workspace


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each city's row count, time range, coverage grade, percentage of real readings and AQI range."""
    return load_all_series(spark, data_dir).transform(profile.dataset_summary).rows()


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of hours without real readings, including for cities that stopped reporting or never reported."""
    return episodes.collection_outages(
        load_current_rows(spark, data_dir), read_input(spark, data_dir, "sites")
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures that contain nulls in each city by descending null count."""
    counts_df = load_all_series(spark, data_dir).transform(profile.null_counts).rows()
    return counts_df.withColumnRenamed("total_nulls", "city_nulls")


def profile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI per city and UTC hour of day."""
    return load_real_series(spark, data_dir).transform(profile.profile_by_hour).rows()


def profile_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI per city and UTC day of week."""
    return (
        load_real_series(spark, data_dir).transform(profile.profile_by_weekday).rows()
    )


def profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI per city and calendar month across all years."""
    return load_real_series(spark, data_dir).transform(profile.profile_by_month).rows()


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the eleven measures for each city."""
    return (
        load_real_series(spark, data_dir)
        .transform(correlation.correlation_matrix)
        .rows()
    )


def target_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's pollutants by their correlation with AQI."""
    return (
        load_real_series(spark, data_dir)
        .transform(correlation.pollutant_ranking)
        .rows()
    )


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AQI and weather with per-city and global row numbers in time order. AQI is null for placeholders."""
    per_city_df = (
        load_all_series(spark, data_dir).scan({"city_position": POSITION}).rows()
    )
    series_df = per_city_df.selectExpr(
        *KEY, "city_position", "if(aqi > 0, aqi, NULL) AS aqi", *WEATHER
    )
    numbered_df = add_global_row_number(series_df, ["timestamp", "city"])
    return numbered_df.select(*KEY, "position", "city_position", "aqi", *WEATHER)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics per city for each measure, and for AQI over real readings only."""
    return distribution.describe_with_real_aqi(load_all_series(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of AQI and each pollutant per city."""
    return distribution.compute_histograms(load_real_series(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of AQI per city."""
    return distribution.box_stats(load_real_series(spark, data_dir), ["aqi"]).drop(
        "measure"
    )


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find AQI and pollutant values outside their city's IQR fences."""
    return distribution.find_outliers(load_real_series(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure per country and for the whole network."""
    real_df = real_rows(load_current_rows(spark, data_dir))
    return distribution.compute_area_quartiles(
        real_df, read_input(spark, data_dir, "sites")
    )


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each pollutant per city from approximate quartiles."""
    stats_df = distribution.box_stats(
        load_real_series(spark, data_dir), POLLUTANTS, exact=False
    )
    summary_df = stats_df.selectExpr(
        "* EXCEPT (n_low, n_high)", "n_low + n_high AS n_outliers"
    )
    return summary_df.withColumnRenamed("measure", "pollutant")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality, AQI statistics, correlations and temporal patterns for all cities combined."""
    return explore(Workspace.scratch(spark), load_current_rows(spark, data_dir))
