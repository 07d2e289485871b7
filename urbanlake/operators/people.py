"""People records: salary bands, statistics, search and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.bands import band
from urbanlake.functions.numbers import age_years

# Salary bands: strictly above 100000 High, strictly above 60000 Medium, else Low.
SALARY_BANDS = [(">", 100000, "High"), (">", 60000, "Medium")]


def salary_band(df: DataFrame) -> DataFrame:
    return df.withColumn("salary_category", band("salary", SALARY_BANDS, "Low"))


def people_stats(people: DataFrame, as_of: str) -> DataFrame:
    return people.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg(F.col("salary").cast("double")).alias("average_salary"),
        F.avg(age_years(F.col("date_of_birth"), F.lit(as_of).cast("date"))).alias("average_age"))


def salary_distribution(people: DataFrame) -> DataFrame:
    return (salary_band(people).groupBy("salary_category").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("salary_category").asc()))


def top_cities(people: DataFrame, n: int = 5) -> DataFrame:
    return (people.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("city").asc()).limit(n))


def filter_choices(people: DataFrame) -> DataFrame:
    cities = people.where(F.col("city").isNotNull()).select(
        F.lit("city").alias("kind"), F.col("city").alias("value")).distinct()
    bands = salary_band(people).select(
        F.lit("salary_category").alias("kind"), F.col("salary_category").alias("value")).distinct()
    return cities.unionByName(bands).orderBy("kind", "value")


def filter_people(people: DataFrame, name_pattern: str | None = None, city: str | None = None,
                  band_label: str | None = None) -> DataFrame:
    """Case-insensitive regular expression on name; exact city and band."""
    df = salary_band(people)
    cond = F.lit(True)
    if name_pattern:
        cond = cond & F.col("name").rlike("(?iu)" + name_pattern)
    if city:
        cond = cond & (F.col("city") == city)
    if band_label:
        cond = cond & (F.col("salary_category") == band_label)
    return df.where(F.coalesce(cond, F.lit(False)))
