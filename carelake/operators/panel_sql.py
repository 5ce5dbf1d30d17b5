"""DuckDB SQL that states what the panel queries return.

The raw table is the view ``country_indicators``.  Rounded means use integer
arithmetic on exactly scaled sums, so they are exact and round half up.
"""


def _mean_1dp(expr: str, scale: int) -> str:
    """Exact mean of non-NULL ``expr`` rounded half up to 1 decimal, as DOUBLE."""
    s = f"CAST(sum(CAST({expr} AS DECIMAL(24,{scale}))) * {10 ** scale} AS HUGEINT)"
    d = f"(count({expr}) * {10 ** (scale - 1)})"
    tenths = f"sign({s}) * ((2 * abs({s}) + {d}) // (2 * {d}))"
    return f"CASE WHEN count({expr}) > 0 THEN CAST({tenths} AS DOUBLE) / 10 END"


_HALF = "CAST(0.5 AS DECIMAL(2,1))"

DROP_DUPLICATE_ROWS = """
SELECT row_id, country, year, status, life_expectancy, adult_mortality, infant_deaths,
       under_five_deaths, percentage_expenditure, bmi, gdp
FROM country_indicators
QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY row_id) = 1
"""

DUPLICATE_ROWS = """
SELECT row_id, country, year, country || CAST(year AS VARCHAR) AS composite_key, CAST(rn AS INTEGER) AS row_num
FROM (SELECT *, row_number() OVER (PARTITION BY country, year ORDER BY row_id) AS rn FROM country_indicators)
WHERE rn >= 2
"""


def _fill_status(source: str) -> str:
    return f"""
SELECT t.* REPLACE (
  CASE WHEN t.status IS NOT NULL AND t.status <> '' THEN t.status
       WHEN f.any_ing THEN 'Developing'
       WHEN f.any_ed THEN 'Developed'
       ELSE t.status END AS status)
FROM ({source}) t
JOIN (SELECT country, bool_or(coalesce(status = 'Developing', false)) AS any_ing,
             bool_or(coalesce(status = 'Developed', false)) AS any_ed
      FROM ({source}) GROUP BY country) f ON f.country = t.country
"""


def _interpolate(source: str) -> str:
    return f"""
WITH src AS ({source}),
v AS (SELECT country, year, arg_min(life_expectancy, row_id) AS value FROM src GROUP BY country, year)
SELECT s.* REPLACE (
  CASE WHEN s.life_expectancy IS NULL AND p.value IS NOT NULL AND n.value IS NOT NULL
       THEN CAST(round((p.value + n.value) * {_HALF}, 1) AS DECIMAL(4,1))
       ELSE s.life_expectancy END AS life_expectancy)
FROM src s
LEFT JOIN v p ON p.country = s.country AND p.year = s.year - 1
LEFT JOIN v n ON n.country = s.country AND n.year = s.year + 1
"""


FILL_STATUS = f"SELECT row_id, country, year, status FROM ({_fill_status('SELECT * FROM country_indicators')})"

PROPAGATE_STATUS = """
SELECT t.row_id, t.country, t.year,
       CASE WHEN f.any_ing THEN 'Developing' ELSE t.status END AS status
FROM country_indicators t
JOIN (SELECT country, bool_or(coalesce(status = 'Developing', false)) AS any_ing
      FROM country_indicators GROUP BY country) f ON f.country = t.country
"""

INTERPOLATE_GAPS = (
    f"SELECT row_id, country, year, life_expectancy FROM ({_interpolate('SELECT * FROM country_indicators')})"
)

CLEAN_PANEL = _interpolate(_fill_status(DROP_DUPLICATE_ROWS))

STATUS_DONORS = """
SELECT b.row_id AS blank_row_id, d.row_id AS donor_row_id, b.country, b.year AS blank_year,
       d.year AS donor_year, d.status AS donor_status
FROM country_indicators b JOIN country_indicators d ON d.country = b.country
WHERE (b.status IS NULL OR b.status = '') AND d.status IS NOT NULL AND d.status <> ''
"""

GAP_NEIGHBOURS = f"""
SELECT g.row_id, g.country, g.year, p.row_id AS previous_row_id, p.life_expectancy AS previous_value,
       n.row_id AS next_row_id, n.life_expectancy AS next_value,
       CAST(round((p.life_expectancy + n.life_expectancy) * {_HALF}, 1) AS DECIMAL(4,1)) AS mean_value
FROM country_indicators g
JOIN country_indicators p ON p.country = g.country AND p.year = g.year - 1
JOIN country_indicators n ON n.country = g.country AND n.year = g.year + 1
WHERE g.life_expectancy IS NULL
"""

MISSING_VALUE_ROWS = """
SELECT row_id, 'status_blank' AS check_name, country, year FROM country_indicators
WHERE status IS NULL OR status = ''
UNION ALL
SELECT row_id, 'life_expectancy_missing', country, year FROM country_indicators WHERE life_expectancy IS NULL
UNION ALL
SELECT row_id, 'expenditure_missing', country, year FROM country_indicators WHERE percentage_expenditure IS NULL
"""

DEVELOPING_COUNTRIES = "SELECT DISTINCT country FROM country_indicators WHERE status = 'Developing'"

_C = f"WITH c AS ({CLEAN_PANEL})"

YEAR_BOUNDS = f"{_C} SELECT min(year) AS min_year, max(year) AS max_year FROM c"

METRIC_RANGE = f"""{_C}
SELECT country, max_life, min_life, CAST(round(max_life - min_life, 1) AS DECIMAL(4,1)) AS spread
FROM (SELECT country, max(life_expectancy) AS max_life, min(life_expectancy) AS min_life FROM c GROUP BY country)
WHERE max_life IS NOT NULL AND min_life IS NOT NULL AND max_life <> 0 AND min_life <> 0
"""

ENTITY_PEAK = f"""{_C}
SELECT row_id, country, year, life_expectancy,
       max(life_expectancy) OVER (PARTITION BY country) AS peak_life_expectancy
FROM c
"""


def _endpoint(where: str) -> str:
    return f"""{_C},
e AS (SELECT country, min(year) AS start_year, max(year) AS end_year FROM c {where} GROUP BY country)
SELECT e.country, e.start_year, e.end_year, s.life_expectancy AS start_value, t.life_expectancy AS end_value,
       CAST(round(t.life_expectancy - s.life_expectancy, 1) AS DECIMAL(4,1)) AS change,
       CASE WHEN t.life_expectancy > s.life_expectancy THEN '+ Increase'
            WHEN t.life_expectancy < s.life_expectancy THEN '- Decrease'
            ELSE 'No Change' END AS trend
FROM e JOIN c s ON s.country = e.country AND s.year = e.start_year
       JOIN c t ON t.country = e.country AND t.year = e.end_year
"""


ENDPOINT_TREND = _endpoint("")
ENDPOINT_TREND_VALID = _endpoint("WHERE life_expectancy > 0").replace(
    "JOIN c s ON", "JOIN (SELECT * FROM c WHERE life_expectancy > 0) s ON"
).replace("JOIN c t ON", "JOIN (SELECT * FROM c WHERE life_expectancy > 0) t ON")

INVALID_ENDPOINTS = f"""{_C},
b AS (SELECT * FROM c WHERE life_expectancy <= 0)
SELECT row_id, country, year,
       min(year) OVER w AS first_year, arg_min(life_expectancy, year) OVER w AS first_value,
       max(year) OVER w AS last_year, arg_max(life_expectancy, year) OVER w AS last_value
FROM b WINDOW w AS (PARTITION BY country)
"""

YEARLY_AVERAGE = f"""{_C}
SELECT year, {_mean_1dp('life_expectancy', 1)} AS average_life_expectancy
FROM c WHERE life_expectancy IS NOT NULL AND life_expectancy <> 0 GROUP BY year
"""


def _life_versus(other: str, name: str) -> str:
    return f"""{_C}
SELECT * FROM (
  SELECT country, {_mean_1dp('life_expectancy', 1)} AS average_life, {_mean_1dp(other, 6)} AS {name}
  FROM c GROUP BY country)
WHERE average_life > 0 AND {name} > 0
"""


LIFE_VS_GDP = _life_versus("gdp", "average_gdp")
LIFE_VS_BMI = _life_versus("bmi", "average_bmi")

GDP_SPLIT = f"""{_C}
SELECT count(*) FILTER (WHERE gdp >= 1500) AS high_count,
       avg(CAST(life_expectancy AS DOUBLE)) FILTER (WHERE gdp >= 1500) AS high_life,
       count(*) FILTER (WHERE gdp <= 1500) AS low_count,
       avg(CAST(life_expectancy AS DOUBLE)) FILTER (WHERE gdp <= 1500) AS low_life
FROM c
"""

STATUS_SUMMARY = f"""{_C}
SELECT status, count(DISTINCT country) AS country_count,
       {_mean_1dp('life_expectancy', 1)} AS average_life_expectancy
FROM c GROUP BY status
"""

RUNNING_TOTAL = f"""{_C}
SELECT row_id, country, year, adult_mortality,
       CAST(sum(adult_mortality) OVER (PARTITION BY country ORDER BY year
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_adult_mortality
FROM c
"""

ENTITY_YEAR_EXTREMES = f"""{_C}
SELECT country, year, min(infant_deaths) AS min_infant_deaths, max(infant_deaths) AS max_infant_deaths
FROM c GROUP BY country, year
"""

ENTITY_SERIES = f"""{_C}
SELECT year, infant_deaths FROM c WHERE country = (SELECT min(country) FROM c)
"""

ZERO_METRIC_ROWS = f"""{_C}
SELECT row_id, country, year, infant_deaths, under_five_deaths FROM c WHERE infant_deaths = 0
"""

ZERO_YEARS_BY_ENTITY = f"""{_C}
SELECT country, count(*) AS zero_years FROM c WHERE infant_deaths = 0 GROUP BY country
"""

ALWAYS_ZERO_ENTITIES = f"""{_C}
SELECT country, count(*) AS zero_years FROM c WHERE infant_deaths = 0 GROUP BY country HAVING count(*) = 16
"""

PANEL_COUNTS = f"""{_C}
SELECT count(*) AS row_count, count(*) FILTER (WHERE infant_deaths = 0) AS zero_rows,
       count(DISTINCT country) AS countries,
       count(DISTINCT year) FILTER (WHERE infant_deaths = 0) AS zero_years,
       count(DISTINCT country) FILTER (WHERE infant_deaths = 0) AS zero_countries
FROM c
"""

SHARPEST_DECLINES = f"""
WITH t AS ({ENDPOINT_TREND_VALID}),
r AS (SELECT CAST(row_number() OVER (ORDER BY change ASC, country ASC) AS INTEGER) AS rank, *
      FROM t WHERE change < 0)
SELECT rank, country, start_year, end_year, start_value, end_value, change FROM r WHERE rank <= 10
"""

DISTINCT_STATUSES = "SELECT DISTINCT status FROM country_indicators WHERE status <> ''"

DISTINCT_YEARS = "SELECT DISTINCT year FROM country_indicators"
