"""Member joins, the name-to-age lookup and the channel-by-name product.

``members`` (unique ids, skewed names) join ``member_cities`` (repeated and
orphan ids) on member id. Outer joins write the text 'null' for the side
that found no partner and keep real nulls elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.counting import distinct_rows
from streamtally.operators.relational import (
    MISSING_TEXT,
    broadcast_lookup,
    cross_join,
    equi_join,
)
from streamtally.sources.tables import read_table


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    members = read_table(spark, data_dir, "members", ["member_id", "name"])
    cities = read_table(spark, data_dir, "member_cities", ["member_id", "city"])
    return members, cities


def member_city_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """(member_id, name, city) for every member and city row with equal ids."""
    members, cities = _sides(spark, data_dir)
    return equi_join(members, cities, "member_id", "inner")


def member_city_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member; a member without a city row gets the city text 'null'."""
    members, cities = _sides(spark, data_dir)
    return equi_join(members, cities, "member_id", "left", fill=MISSING_TEXT)


def member_city_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city row; one without a member gets the name text 'null'."""
    members, cities = _sides(spark, data_dir)
    return equi_join(members, cities, "member_id", "right", fill=MISSING_TEXT)


def member_city_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and city rows of both sides; the id from whichever side is present."""
    members, cities = _sides(spark, data_dir)
    return equi_join(members, cities, "member_id", "full", fill=MISSING_TEXT)


def broadcast_age_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member with 'name,age' from the small name-to-age table.

    Names match exactly; the entry with the greatest entry_no wins; a miss or
    a null age gives 'name,null' and a null name 'null,null'. One row per
    member: member_id, lookup.
    """
    members = read_table(spark, data_dir, "members", ["member_id", "name"])
    ages = read_table(spark, data_dir, "name_ages", ["entry_no", "name", "age"])
    joined = broadcast_lookup(members, ages, key="name", value="age", order="entry_no")
    lookup = F.concat(F.coalesce(F.col("name"), F.lit(MISSING_TEXT)), F.lit(","),
                      F.coalesce(F.col("age").cast("string"), F.lit(MISSING_TEXT)))
    return joined.select("member_id", lookup.alias("lookup"))


def channel_name_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a distinct socket channel and a name_ages entry.

    The result holds every pair by definition, so it grows with both sides.
    """
    channels = distinct_rows(read_table(spark, data_dir, "socket_lines", ["channel"]))
    names = read_table(spark, data_dir, "name_ages", ["entry_no", "name"])
    return cross_join(channels, names).select("channel", "entry_no", "name")


# Reference SQL (DuckDB).

MEMBER_CITY_INNER_JOIN_SQL = """SELECT m.member_id, m.name, c.city
FROM members m JOIN member_cities c ON m.member_id = c.member_id"""

MEMBER_CITY_LEFT_JOIN_SQL = """SELECT m.member_id, m.name,
  CASE WHEN c.member_id IS NULL THEN 'null' ELSE c.city END AS city
FROM members m LEFT JOIN member_cities c ON m.member_id = c.member_id"""

MEMBER_CITY_RIGHT_JOIN_SQL = """SELECT c.member_id,
  CASE WHEN m.member_id IS NULL THEN 'null' ELSE m.name END AS name, c.city
FROM members m RIGHT JOIN member_cities c ON m.member_id = c.member_id"""

MEMBER_CITY_FULL_JOIN_SQL = """SELECT coalesce(m.member_id, c.member_id) AS member_id,
  CASE WHEN m.member_id IS NULL THEN 'null' ELSE m.name END AS name,
  CASE WHEN c.member_id IS NULL THEN 'null' ELSE c.city END AS city
FROM members m FULL JOIN member_cities c ON m.member_id = c.member_id"""

BROADCAST_AGE_LOOKUP_SQL = """WITH latest AS (
  SELECT name, age FROM (
    SELECT name, age, row_number() OVER (PARTITION BY name ORDER BY entry_no DESC) AS rn
    FROM name_ages) WHERE rn = 1)
SELECT m.member_id,
  coalesce(m.name, 'null') || ',' || coalesce(CAST(l.age AS VARCHAR), 'null') AS lookup
FROM members m LEFT JOIN latest l ON m.name = l.name"""

CHANNEL_NAME_CROSS_SQL = """SELECT c.channel, n.entry_no, n.name
FROM (SELECT DISTINCT channel FROM socket_lines) c CROSS JOIN name_ages n"""


def city_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per city, and the mean of the ages that the name lookup knows.

    Members are counted per city and name first, so ages join a small table.
    A name's entry with the greatest entry_no gives its age: city, members,
    known_ages, mean_age.
    """
    members, cities = _sides(spark, data_dir)
    ages = read_table(spark, data_dir, "name_ages").groupBy("name").agg(F.max_by("age", "entry_no").alias("age"))
    named = equi_join(members, cities, "member_id", "inner").distinct().groupBy("city", "name").count()
    known = F.when(F.col("age").isNotNull(), F.col("count"))
    return named.join(ages, "name", "left").groupBy("city").agg(
        F.sum("count").alias("members"), F.coalesce(F.sum(known), F.lit(0)).alias("known_ages"),
        (F.sum(F.col("age") * known) / F.sum(known)).alias("mean_age"))


CITY_AGE_PROFILE_SQL = """
WITH ages AS (
  SELECT name, age FROM name_ages QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_no DESC) = 1),
pairs AS (SELECT DISTINCT c.city, m.member_id, m.name FROM members m JOIN member_cities c USING (member_id))
SELECT city, count(*) AS members, count(age) AS known_ages, avg(age) AS mean_age
FROM pairs LEFT JOIN ages USING (name) GROUP BY city
"""
