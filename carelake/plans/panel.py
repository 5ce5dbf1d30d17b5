"""Country-by-year panel jobs: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``country_indicators`` as Parquet.  The cleaned panel is
written once for each state of the input; the analyses read the written table, as
a team would read a cleaned table instead of re-cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import panel
from carelake.session import configure
from carelake.sources.tables import derived_table, location_for, read_table, write_parquet


def raw_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "country_indicators")


def panel_location(spark: SparkSession, base_dir: str) -> str:
    return location_for(spark, "panel", base_dir)


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written cleaned panel, cleaned anew when the input table has changed."""
    path = f"{panel_location(spark, base_dir)}/clean_panel"
    return derived_table(
        spark, base_dir, ["country_indicators"], path, lambda: panel.clean_panel(raw_panel(spark, base_dir))
    )


def clean_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned panel, with duplicate and gap inspections written beside it.

    The inspection table holds the number of repeated country-years and of
    gap triples in the raw and in the cleaned panel; after cleaning both are 0
    unless a gap has no neighbours on both sides.
    """
    raw, clean = raw_panel(spark, base_dir), cleaned(spark, base_dir)
    inspections = (
        panel.duplicate_rows(raw).select(F.lit("duplicates_before").alias("check"))
        .unionByName(panel.gap_neighbours(raw).select(F.lit("gaps_before").alias("check")))
        .unionByName(panel.duplicate_rows(clean).select(F.lit("duplicates_after").alias("check")))
        .unionByName(panel.gap_neighbours(clean).select(F.lit("gaps_after").alias("check")))
        .groupBy("check")
        .count()
    )
    write_parquet(inspections, f"{panel_location(spark, base_dir)}/clean_panel_inspections")
    return clean


# ---- steps on the raw panel -------------------------------------------------------


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.duplicate_rows(raw_panel(spark, base_dir))


def drop_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.drop_duplicate_rows(raw_panel(spark, base_dir))


def propagate_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.propagate_status(raw_panel(spark, base_dir))


def fill_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.fill_status(raw_panel(spark, base_dir))


def status_donors(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.status_donors(raw_panel(spark, base_dir))


def gap_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.gap_neighbours(raw_panel(spark, base_dir))


def interpolate_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.interpolate_gaps(raw_panel(spark, base_dir))


def missing_value_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.missing_value_rows(raw_panel(spark, base_dir))


def developing_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.developing_countries(raw_panel(spark, base_dir))


def distinct_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.distinct_statuses(raw_panel(spark, base_dir))


def distinct_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.distinct_years(raw_panel(spark, base_dir))


# ---- analyses of the cleaned panel ------------------------------------------------


def year_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.year_bounds(cleaned(spark, base_dir))


def metric_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.metric_range(cleaned(spark, base_dir))


def entity_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.entity_peak(cleaned(spark, base_dir))


def endpoint_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.endpoint_trend(cleaned(spark, base_dir))


def endpoint_trend_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.endpoint_trend_valid(cleaned(spark, base_dir))


def invalid_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.invalid_endpoints(cleaned(spark, base_dir))


def yearly_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.yearly_average(cleaned(spark, base_dir))


def life_vs_gdp(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.life_vs_gdp(cleaned(spark, base_dir))


def life_vs_bmi(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.life_vs_bmi(cleaned(spark, base_dir))


def gdp_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.gdp_split(cleaned(spark, base_dir))


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.status_summary(cleaned(spark, base_dir))


def running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.running_total(cleaned(spark, base_dir))


def entity_year_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.entity_year_extremes(cleaned(spark, base_dir))


def entity_series(spark: SparkSession, base_dir: str, country: str | None = None) -> DataFrame:
    """One country's infant deaths by year; without a country, the first by name."""
    c = cleaned(spark, base_dir)
    if country is not None:
        return panel.entity_series(c, country)
    chosen = F.broadcast(panel.first_country(c).withColumnRenamed("country", "_chosen"))
    return c.join(chosen, c["country"] == chosen["_chosen"]).select("year", "infant_deaths")


def zero_metric_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.zero_metric_rows(cleaned(spark, base_dir))


def zero_years_by_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.zero_years_by_entity(cleaned(spark, base_dir))


def always_zero_entities(spark: SparkSession, base_dir: str, periods: int = 16) -> DataFrame:
    return panel.always_zero_entities(cleaned(spark, base_dir), periods)


def panel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.panel_counts(cleaned(spark, base_dir))


def sharpest_declines(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return panel.sharpest_declines(cleaned(spark, base_dir), k)
