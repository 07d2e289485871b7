"""People records: salary bands, statistics, filter menus, search and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.operators import people as P
from urbanlake.operators.retail_reports import paginate
from urbanlake.session import scratch_path
from urbanlake.sources.sinks import export_csv, export_json
from urbanlake.sources.tables import read_table

PEOPLE_AS_OF = "2026-04-01"
SEARCH = {"name_pattern": "o'n|^zo", "city": "Greyport", "band_label": "Medium"}
PEOPLE_PAGE = 3
PEOPLE_PER_PAGE = 100


def _people(spark, data_dir):
    return read_table(spark, data_dir, "people_records")


def people_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with their salary band, exported as CSV with a header and as JSON."""
    banded = P.salary_band(_people(spark, data_dir))
    root = scratch_path(spark, "exports")
    export_csv(banded, f"{root}/people_csv")
    export_json(banded, f"{root}/people_json")
    return banded


_BAND = ("CASE WHEN salary > 100000 THEN 'High' WHEN salary > 60000 THEN 'Medium' "
         "ELSE 'Low' END")

PEOPLE_SALARY_BANDS_SQL = f"SELECT *, {_BAND} AS salary_category FROM people_records"


def people_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count, mean salary and mean age."""
    return P.people_stats(_people(spark, data_dir), PEOPLE_AS_OF)


PEOPLE_STATS_SQL = """
SELECT count(*) AS total_records, avg(CAST(salary AS DOUBLE)) AS average_salary,
       avg(datediff('day', date_of_birth, DATE '2026-04-01') / 365.25) AS average_age
FROM people_records
"""


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per salary band, largest first."""
    return P.salary_distribution(_people(spark, data_dir))


SALARY_DISTRIBUTION_SQL = f"""
SELECT {_BAND} AS salary_category, count(*) AS count FROM people_records
GROUP BY 1 ORDER BY count DESC, salary_category
"""


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent cities."""
    return P.top_cities(_people(spark, data_dir))


TOP_CITIES_SQL = """
SELECT city, count(*) AS count FROM people_records WHERE city IS NOT NULL
GROUP BY city ORDER BY count DESC, city LIMIT 5
"""


def city_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct cities and salary bands for the filter menus."""
    return P.filter_choices(_people(spark, data_dir))


CITY_CHOICES_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT 'city' AS kind, city AS value FROM people_records WHERE city IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'salary_category', {_BAND} FROM people_records)
ORDER BY kind, value
"""


def people_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose name matches the pattern, in the chosen city and band."""
    return P.filter_people(_people(spark, data_dir), **SEARCH)


PEOPLE_SEARCH_SQL = f"""
SELECT *, {_BAND} AS salary_category FROM people_records
WHERE regexp_matches(name, 'o''n|^zo', 'i') AND city = 'Greyport' AND {_BAND} = 'Medium'
"""


def people_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 of the people list in id order, with totals."""
    people = P.salary_band(_people(spark, data_dir))
    page = paginate(people, [F.col("id").asc()], PEOPLE_PAGE, PEOPLE_PER_PAGE)
    return page.select("position", *people.columns, "total", "total_pages")


PEOPLE_PAGE_SQL = f"""
WITH n AS (SELECT row_number() OVER (ORDER BY id) AS position, *, {_BAND} AS salary_category
           FROM people_records)
SELECT CAST(position AS BIGINT) AS position, id, name, city, salary, date_of_birth,
       salary_category, (SELECT count(*) FROM people_records) AS total,
       CAST(ceil((SELECT count(*) FROM people_records) / 100.0) AS BIGINT) AS total_pages
FROM n WHERE position BETWEEN 201 AND 300 ORDER BY position
"""
