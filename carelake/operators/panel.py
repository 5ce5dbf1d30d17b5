"""Country-by-year health panel: cleaning steps and analyses.

Cleaning (``clean_panel``) runs three steps in order:

1. keep the lowest ``row_id`` of each (country, year);
2. fill a blank status (NULL or '') from the same country, 'Developing' first,
   then 'Developed';
3. fill a missing life expectancy with the mean of the years just before and
   after, when both exist with values.

Text compares exactly (case, accents and spaces count).  Averages are
computed on exact decimals and rounded half up.

Scale notes: repeated country-years are removed with an aggregate (map-side
partial, so a heavily repeated key is reduced before it shuffles), not with a
window.  Once a panel has one row per country and year a country holds at
most one row per year, and the year range does not grow with the data, so
windows partitioned by country stay small however many countries there are.
Per-country status flags are one row per country; Spark broadcasts them while they
are small and splits the partition of a country with very many rows otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PANEL_COLUMNS = [
    "row_id", "country", "year", "status", "life_expectancy", "adult_mortality",
    "infant_deaths", "under_five_deaths", "percentage_expenditure", "bmi", "gdp",
]
DEVELOPING = "Developing"
DEVELOPED = "Developed"
LIFE = "life_expectancy"


def is_blank(status: Column) -> Column:
    return status.isNull() | (status == F.lit(""))


def exact_mean_1dp(value: Column, scale: int = 6) -> Column:
    """Mean of non-NULL values, computed on decimals and rounded half up to 1 decimal."""
    d = value.cast(f"decimal(24,{scale})")
    return F.round(F.sum(d) / F.count(d), 1).cast("double")


# ---- cleaning steps -----------------------------------------------------------


def duplicate_rows(panel: DataFrame) -> DataFrame:
    """Every repeated copy of a (country, year) after its first, numbered by row_id."""
    w = Window.partitionBy("country", "year").orderBy("row_id")
    numbered = panel.select(
        "row_id", "country", "year", F.row_number().over(w).alias("row_num")
    )
    return numbered.where(F.col("row_num") >= 2).select(
        "row_id", "country", "year",
        F.concat(F.col("country"), F.col("year").cast("string")).alias("composite_key"),
        F.col("row_num").cast("int"),
    )


def drop_duplicate_rows(panel: DataFrame) -> DataFrame:
    """One row per (country, year): the one with the lowest row_id, unchanged."""
    others = [c for c in PANEL_COLUMNS if c not in ("country", "year")]
    kept = panel.groupBy("country", "year").agg(F.min(F.struct(*others)).alias("_r"))
    return kept.select(
        F.col("_r.row_id").alias("row_id"), "country", "year",
        *[F.col(f"_r.{c}").alias(c) for c in others if c != "row_id"],
    ).select(*PANEL_COLUMNS)


def _status_flags(panel: DataFrame) -> DataFrame:
    return panel.groupBy(F.col("country").alias("_country")).agg(
        F.max((F.col("status") == DEVELOPING).cast("int")).alias("_any_developing"),
        F.max((F.col("status") == DEVELOPED).cast("int")).alias("_any_developed"),
    )


def _with_flags(panel: DataFrame, donors: DataFrame) -> DataFrame:
    flags = _status_flags(donors)
    return panel.join(flags, panel["country"] == flags["_country"], "left").drop("_country")


def propagate_status(panel: DataFrame) -> DataFrame:
    """Every row of a country that has a 'Developing' row becomes 'Developing'."""
    rows = _with_flags(panel, panel)
    status = F.when(F.col("_any_developing") == 1, F.lit(DEVELOPING)).otherwise(F.col("status"))
    return rows.select("row_id", "country", "year", status.alias("status"))


def _filled_status() -> Column:
    return (
        F.when(~is_blank(F.col("status")), F.col("status"))
        .when(F.col("_any_developing") == 1, F.lit(DEVELOPING))
        .when(F.col("_any_developed") == 1, F.lit(DEVELOPED))
        .otherwise(F.col("status"))
    )


def fill_status_rows(panel: DataFrame) -> DataFrame:
    """All panel columns with blank statuses filled from the same country's rows."""
    rows = _with_flags(panel, panel)
    return rows.withColumn("status", _filled_status()).select(*panel.columns)


def fill_status(panel: DataFrame) -> DataFrame:
    """Blank statuses filled from the same country, 'Developing' taking precedence."""
    return fill_status_rows(panel).select("row_id", "country", "year", "status")


def status_donors(panel: DataFrame) -> DataFrame:
    """Each blank-status row paired with every non-blank row of its country.

    This listing is quadratic per country by definition; it is an equi-join
    on country, so adaptive execution can split a country with many rows.
    """
    blank = panel.where(is_blank(F.col("status"))).select(
        F.col("row_id").alias("blank_row_id"), F.col("country"), F.col("year").alias("blank_year")
    )
    donors = panel.where(~is_blank(F.col("status"))).select(
        F.col("row_id").alias("donor_row_id"), F.col("country").alias("_donor_country"),
        F.col("year").alias("donor_year"), F.col("status").alias("donor_status"),
    )
    pairs = blank.join(donors, blank["country"] == donors["_donor_country"], "inner")
    return pairs.select(
        "blank_row_id", "donor_row_id", "country", "blank_year", "donor_year", "donor_status"
    )


def _neighbour_values(panel: DataFrame) -> DataFrame:
    """Per (country, year): the value of the lowest row_id, and the values of year-1 and year+1."""
    values = panel.groupBy("country", "year").agg(
        F.min(F.struct("row_id", LIFE))[LIFE].alias("_value")
    )
    w = Window.partitionBy("country").orderBy("year")
    prev_ok = F.lag("year").over(w) == F.col("year") - 1
    next_ok = F.lead("year").over(w) == F.col("year") + 1
    return values.select(
        F.col("country").alias("_n_country"), F.col("year").alias("_n_year"),
        F.when(prev_ok, F.lag("_value").over(w)).alias("_prev"),
        F.when(next_ok, F.lead("_value").over(w)).alias("_next"),
    )


def _mean_of_two(a: Column, b: Column) -> Column:
    return F.round((a + b) / F.lit(2), 1).cast("decimal(4,1)")


def interpolate_rows(panel: DataFrame) -> DataFrame:
    """All panel columns with single-year life-expectancy gaps filled.

    Neighbours are read before any filling, so gaps never chain.
    """
    n = _neighbour_values(panel)
    rows = panel.join(
        n, (panel["country"] == n["_n_country"]) & (panel["year"] == n["_n_year"]), "left"
    )
    filled = F.when(
        F.col(LIFE).isNull() & F.col("_prev").isNotNull() & F.col("_next").isNotNull(),
        _mean_of_two(F.col("_prev"), F.col("_next")),
    ).otherwise(F.col(LIFE))
    return rows.withColumn(LIFE, filled.cast("decimal(4,1)")).select(*panel.columns)


def interpolate_gaps(panel: DataFrame) -> DataFrame:
    return interpolate_rows(panel).select("row_id", "country", "year", LIFE)


def gap_neighbours(panel: DataFrame) -> DataFrame:
    """Each missing value beside the rows of the year before and after, and their mean."""
    gaps = panel.where(F.col(LIFE).isNull()).select("row_id", "country", "year")
    prev = panel.select(
        F.col("row_id").alias("previous_row_id"), F.col("country").alias("_p_country"),
        F.col("year").alias("_p_year"), F.col(LIFE).alias("previous_value"),
    )
    nxt = panel.select(
        F.col("row_id").alias("next_row_id"), F.col("country").alias("_x_country"),
        F.col("year").alias("_x_year"), F.col(LIFE).alias("next_value"),
    )
    rows = gaps.join(
        prev, (gaps["country"] == prev["_p_country"]) & (gaps["year"] - 1 == prev["_p_year"])
    ).join(nxt, (gaps["country"] == nxt["_x_country"]) & (gaps["year"] + 1 == nxt["_x_year"]))
    return rows.select(
        "row_id", "country", "year", "previous_row_id", "previous_value", "next_row_id",
        "next_value", _mean_of_two(F.col("previous_value"), F.col("next_value")).alias("mean_value"),
    )


def missing_value_rows(panel: DataFrame) -> DataFrame:
    """One row per (row, check) for blank status, missing life expectancy, missing expenditure."""
    checks = F.array(
        F.when(is_blank(F.col("status")), F.lit("status_blank")),
        F.when(F.col(LIFE).isNull(), F.lit("life_expectancy_missing")),
        F.when(F.col("percentage_expenditure").isNull(), F.lit("expenditure_missing")),
    )
    return (
        panel.select("row_id", "country", "year", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check_name"))
        .select("row_id", "check_name", "country", "year")
    )


def developing_countries(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("status") == DEVELOPING).select("country").distinct()


def distinct_statuses(panel: DataFrame) -> DataFrame:
    """The statuses that occur, without blank ones, compared exactly."""
    return panel.where(~is_blank(F.col("status"))).select("status").distinct()


def distinct_years(panel: DataFrame) -> DataFrame:
    """The years that have at least one row."""
    return panel.select("year").distinct()


def clean_panel(panel: DataFrame) -> DataFrame:
    """Deduplicate, fill statuses, interpolate single-year gaps (in that order)."""
    return interpolate_rows(fill_status_rows(drop_duplicate_rows(panel)))


# ---- analyses of a cleaned panel (one row per country and year) -------------------


def year_bounds(clean: DataFrame) -> DataFrame:
    return clean.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def metric_range(clean: DataFrame) -> DataFrame:
    """Spread of life expectancy per country; any placeholder 0 drops the country."""
    g = clean.groupBy("country").agg(
        F.max(LIFE).alias("max_life"), F.min(LIFE).alias("min_life")
    )
    keep = (
        F.col("max_life").isNotNull() & F.col("min_life").isNotNull()
        & (F.col("max_life") != 0) & (F.col("min_life") != 0)
    )
    return g.where(keep).select(
        "country", "max_life", "min_life",
        F.round(F.col("max_life") - F.col("min_life"), 1).cast("decimal(4,1)").alias("spread"),
    )


def entity_peak(clean: DataFrame) -> DataFrame:
    w = Window.partitionBy("country")
    return clean.select(
        "row_id", "country", "year", LIFE, F.max(LIFE).over(w).alias("peak_life_expectancy")
    )


def _trend(start: Column, end: Column) -> Column:
    return (
        F.when(end > start, F.lit("+ Increase"))
        .when(end < start, F.lit("- Decrease"))
        .otherwise(F.lit("No Change"))
    )


def endpoint_trend(clean: DataFrame) -> DataFrame:
    """Life expectancy in each country's first and last year, the change and a label.

    The largest change comes first, ties by country; countries without one come last.
    """
    g = clean.groupBy("country").agg(
        F.min(F.struct("year", LIFE)).alias("_first"),
        F.max(F.struct("year", LIFE)).alias("_last"),
    )
    start, end = F.col("_first")[LIFE], F.col("_last")[LIFE]
    return g.select(
        "country",
        F.col("_first.year").alias("start_year"),
        F.col("_last.year").alias("end_year"),
        start.alias("start_value"),
        end.alias("end_value"),
        F.round(end - start, 1).cast("decimal(4,1)").alias("change"),
        _trend(start, end).alias("trend"),
    ).orderBy(F.col("change").desc_nulls_last(), "country")


def endpoint_trend_valid(clean: DataFrame) -> DataFrame:
    """endpoint_trend over the years with a positive value only."""
    return endpoint_trend(clean.where(F.col(LIFE) > 0))


def invalid_endpoints(clean: DataFrame) -> DataFrame:
    """Rows with non-positive life expectancy beside the country's first and last such row."""
    bad = clean.where(F.col(LIFE) <= 0)
    w = Window.partitionBy("country")
    first = F.min(F.struct("year", LIFE)).over(w)
    last = F.max(F.struct("year", LIFE)).over(w)
    return bad.select(
        "row_id", "country", "year",
        first["year"].alias("first_year"), first[LIFE].alias("first_value"),
        last["year"].alias("last_year"), last[LIFE].alias("last_value"),
    )


def yearly_average(clean: DataFrame) -> DataFrame:
    valid = clean.where(F.col(LIFE).isNotNull() & (F.col(LIFE) != 0))
    return valid.groupBy("year").agg(exact_mean_1dp(F.col(LIFE)).alias("average_life_expectancy"))


def _life_versus(clean: DataFrame, other: str, name: str) -> DataFrame:
    g = clean.groupBy("country").agg(
        exact_mean_1dp(F.col(LIFE)).alias("average_life"),
        exact_mean_1dp(F.col(other)).alias(name),
    )
    return g.where((F.col("average_life") > 0) & (F.col(name) > 0))


def life_vs_gdp(clean: DataFrame) -> DataFrame:
    """Average life expectancy and GDP per country, highest GDP first, ties by country."""
    return _life_versus(clean, "gdp", "average_gdp").orderBy(F.desc("average_gdp"), "country")


def life_vs_bmi(clean: DataFrame) -> DataFrame:
    """Average life expectancy and BMI per country, lowest BMI first, ties by country."""
    return _life_versus(clean, "bmi", "average_bmi").orderBy("average_bmi", "country")


def gdp_split(clean: DataFrame, threshold: float = 1500.0) -> DataFrame:
    """Row counts and unrounded mean life expectancy for gdp >= and <= the threshold."""
    high = F.col("gdp") >= threshold
    low = F.col("gdp") <= threshold

    def mean_where(cond: Column) -> Column:
        v = F.when(cond, F.col(LIFE))
        return (F.sum(v) / F.count(v)).cast("double")

    return clean.agg(
        F.count(F.when(high, 1)).cast("bigint").alias("high_count"),
        mean_where(high).alias("high_life"),
        F.count(F.when(low, 1)).cast("bigint").alias("low_count"),
        mean_where(low).alias("low_life"),
    )


def status_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("status").agg(
        F.count_distinct("country").cast("bigint").alias("country_count"),
        exact_mean_1dp(F.col(LIFE)).alias("average_life_expectancy"),
    )


def running_total(clean: DataFrame) -> DataFrame:
    w = Window.partitionBy("country").orderBy("year").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return clean.select(
        "row_id", "country", "year", "adult_mortality",
        F.sum(F.col("adult_mortality").cast("bigint")).over(w).alias("running_adult_mortality"),
    )


def entity_year_extremes(clean: DataFrame) -> DataFrame:
    return clean.groupBy("country", "year").agg(
        F.min("infant_deaths").alias("min_infant_deaths"),
        F.max("infant_deaths").alias("max_infant_deaths"),
    )


def entity_series(clean: DataFrame, country: Column | str) -> DataFrame:
    """One country's infant deaths by year (``country`` is a literal or a Column)."""
    value = F.lit(country) if isinstance(country, str) else country
    return clean.where(F.col("country") == value).select("year", "infant_deaths")


def first_country(clean: DataFrame) -> DataFrame:
    """The smallest country name, as a one-row DataFrame (column ``country``)."""
    return clean.agg(F.min("country").alias("country"))


def zero_metric_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("infant_deaths") == 0).select(
        "row_id", "country", "year", "infant_deaths", "under_five_deaths"
    )


def zero_years_by_entity(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("infant_deaths") == 0)
        .groupBy("country")
        .agg(F.count(F.lit(1)).cast("bigint").alias("zero_years"))
    )


def always_zero_entities(clean: DataFrame, periods: int = 16) -> DataFrame:
    return zero_years_by_entity(clean).where(F.col("zero_years") == periods)


def panel_counts(clean: DataFrame) -> DataFrame:
    zero = F.col("infant_deaths") == 0
    return clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count(F.when(zero, 1)).cast("bigint").alias("zero_rows"),
        F.count_distinct("country").cast("bigint").alias("countries"),
        F.count_distinct(F.when(zero, F.col("year"))).cast("bigint").alias("zero_years"),
        F.count_distinct(F.when(zero, F.col("country"))).cast("bigint").alias("zero_countries"),
    )


def sharpest_declines(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k countries whose valid endpoint life expectancy fell most."""
    falls = endpoint_trend_valid(clean).where(F.col("change") < 0)
    order = [F.col("change").asc(), F.col("country").asc()]
    top = falls.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "country", "start_year", "end_year", "start_value", "end_value", "change",
    )
