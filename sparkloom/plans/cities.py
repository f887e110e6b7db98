"""City table jobs over ``cities``, ``countries`` and ``city_changes``.

Jobs that change the table publish the result as the next version in ``table_root``, or in
a fresh folder where none is given, and return that version read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import cities as ops
from sparkloom.operators.city_search import build_index, search_index
from sparkloom.operators.ordering import deep_page, number_rows, page
from sparkloom.session import checkpoint_dir, output_root, run_dir
from sparkloom.sources.tables import SCHEMAS, read_table, table_path
from sparkloom.sources.text import write_rows
from sparkloom.sources.versions import fingerprint, latest_version, publish_version, read_latest

SEARCH_TEXT = "new qv"
PAGE_NO, PAGE_SIZE = 3, 10


def _cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities")


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.validate_changes(read_table(spark, data_dir, "city_changes"),
                                read_table(spark, data_dir, "countries"))


def _publish(spark: SparkSession, table: DataFrame, job: str, table_root: str | None) -> DataFrame:
    root = table_root or f"{run_dir(spark, job)}/cities"
    publish_version(table, root)
    return read_latest(spark, root, SCHEMAS["cities"])


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole city table, read with its declared schema."""
    return _cities(spark, data_dir)


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed country codes, one per country row, as stored."""
    return read_table(spark, data_dir, "countries").select("country_code")


def lookup_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the cities that update or delete forms name by id."""
    wanted = (read_table(spark, data_dir, "city_changes")
              .where(F.col("action").isin("update", "delete") & F.col("id").isNotNull())
              .select("id").distinct())
    return _cities(spark, data_dir).join(wanted, "id", "left_semi")


def search_cities(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Cities containing every word of ``text`` in their listed fields, ignoring case."""
    return ops.search(_cities(spark, data_dir), text)


def city_trigram_search(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    """As :func:`search_cities`, through an index of letter triples. The index is built on the
    first search and used again for as long as the table's files stay the same."""
    root = f"{output_root(spark)}/city_search_index/{fingerprint(spark, table_path(data_dir, 'cities'))}"
    if latest_version(spark, root) is None:
        publish_version(build_index(_cities(spark, data_dir)), root)
    return search_index(_cities(spark, data_dir), read_latest(spark, root, "gram string, id bigint"), text)


def sort_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table by population, largest first, NULLs last, then id; with positions."""
    order = [F.col("population").desc_nulls_last(), F.col("id").asc()]
    return number_rows(_cities(spark, data_dir), order).select(
        "position", *ops.CITY_COLUMNS)


def page_cities(spark: SparkSession, data_dir: str, page_no: int = PAGE_NO, size: int = PAGE_SIZE) -> DataFrame:
    """One page of the table ordered by exact name, then id."""
    order = [F.col("city_name").asc(), F.col("id").asc()]
    return page(_cities(spark, data_dir), order, page_no, size).select("position", *ops.CITY_COLUMNS)


def deep_city_pages(spark: SparkSession, data_dir: str, page_no: int | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """One page far into the table ordered by population, largest first, then id: the middle
    page if none is named. Only rows near the page are sorted."""
    table = _cities(spark, data_dir)
    page_no = page_no or table.count() // (2 * size) + 1
    return deep_page(table, [("population", True), ("id", False)], page_no, size).select("position", *ops.CITY_COLUMNS)


def validate_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance and first failing check of every form; rejects are written aside."""
    validated = _validated(spark, data_dir)
    write_rows(validated.where(~F.col("accepted")).drop("population_value"),
               f"{run_dir(spark, 'validate_city_changes')}/rejected")
    return validated.select("change_id", "action", "accepted", "reason")


def insert_cities(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Publish the table with the accepted creates appended under new ids."""
    return _publish(spark, ops.insert(_cities(spark, data_dir), _validated(spark, data_dir)), "insert_cities", table_root)


def update_cities(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Publish the table with each city's latest accepted update applied."""
    return _publish(spark, ops.update(_cities(spark, data_dir), _validated(spark, data_dir)), "update_cities", table_root)


def delete_cities(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Publish the table without the cities named by accepted deletes."""
    return _publish(spark, ops.delete(_cities(spark, data_dir), _validated(spark, data_dir)), "delete_cities", table_root)


def _validated_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated forms, written once for jobs that read them several times."""
    checkpoint_dir(spark)
    return _validated(spark, data_dir).checkpoint()


def apply_city_changes(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Validate every form, write rejects aside, apply the accepted ones in order and
    publish the result as a new table version."""
    validated = _validated_once(spark, data_dir)
    write_rows(validated.where(~F.col("accepted")).drop("population_value"),
               f"{run_dir(spark, 'apply_city_changes')}/rejected")
    return _publish(spark, ops.apply_changes(_cities(spark, data_dir), validated), "apply_city_changes", table_root)


def city_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted form that touched a city, with the city's row right after it."""
    return ops.audit(_cities(spark, data_dir), _validated_once(spark, data_dir))


def country_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities, population and largest city per country, and of the cities without one."""
    return ops.by_country(_cities(spark, data_dir), read_table(spark, data_dir, "countries"))


def cities_unknown_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with a missing or unknown country code, and whether it is fixable."""
    return ops.unknown_country(_cities(spark, data_dir), read_table(spark, data_dir, "countries"))


def repair_cities(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Mend names and codes that are wrong only by blanks or case, publish the table with all
    its cities, and return each city with what was done and the fault that remains."""
    checkpoint_dir(spark)
    repaired = ops.repair(_cities(spark, data_dir), read_table(spark, data_dir, "countries")).checkpoint()
    _publish(spark, repaired.select(*ops.CITY_COLUMNS), "repair_cities", table_root)
    return repaired


def find_existing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every accepted new city, the stored ones that it may repeat."""
    return ops.find_existing(_cities(spark, data_dir), _validated(spark, data_dir))


# DuckDB checks.
LIST_CITIES_SQL = "SELECT id, city_name, population, country_code FROM cities"
COUNTRY_CODES_SQL = "SELECT country_code FROM countries"
LOOKUP_CITIES_SQL = """
SELECT id, city_name, population, country_code FROM cities
WHERE id IN (SELECT id FROM city_changes WHERE action IN ('update', 'delete') AND id IS NOT NULL)
"""
SEARCH_CITIES_SQL = """
SELECT id, city_name, population, country_code FROM cities
WHERE contains(lower(concat_ws(' ', coalesce(id::VARCHAR, ''), coalesce(city_name, ''),
                                 coalesce(population::VARCHAR, ''), coalesce(country_code, ''))), 'new')
  AND contains(lower(concat_ws(' ', coalesce(id::VARCHAR, ''), coalesce(city_name, ''),
                                 coalesce(population::VARCHAR, ''), coalesce(country_code, ''))), 'qv')
"""
SORT_CITIES_SQL = """
SELECT row_number() OVER (ORDER BY population DESC NULLS LAST, id)::BIGINT AS position,
       id, city_name, population, country_code FROM cities
"""
PAGE_CITIES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY city_name COLLATE "binary", id)::BIGINT AS position,
         id, city_name, population, country_code FROM cities)
WHERE position BETWEEN 21 AND 30
"""
_BLANKS = "'^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$'"
VALIDATE_CITY_CHANGES_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM city_changes),
v AS (SELECT f.*, regexp_replace(population, {_BLANKS}, '', 'g') AS p,
             country_code IN (SELECT country_code FROM countries) AS known FROM f)
SELECT change_id, action,
       reason IS NULL AS accepted, reason
FROM (SELECT *, CASE
  WHEN action NOT IN ('create', 'update', 'delete') THEN 'bad_action'
  WHEN action IN ('update', 'delete') AND id IS NULL THEN 'missing_id'
  WHEN action IN ('create', 'update') AND coalesce(length(regexp_replace(city_name, {_BLANKS}, '', 'g')) = 0, true)
       THEN 'missing_name'
  WHEN action IN ('create', 'update') AND NOT (coalesce(regexp_full_match(p, '[0-9]+'), false)
       AND try_cast(p AS BIGINT) IS NOT NULL) THEN 'bad_population'
  WHEN action IN ('create', 'update') AND NOT coalesce(known, false) THEN 'unknown_country'
  END AS reason FROM v)
"""
_ACCEPTED = f"""
WITH val AS ({VALIDATE_CITY_CHANGES_SQL}),
acc AS (SELECT DISTINCT c.*, regexp_replace(c.population, {_BLANKS}, '', 'g')::BIGINT AS pv
        FROM city_changes c JOIN val USING (change_id) WHERE val.accepted)
"""
INSERT_CITIES_SQL = f"""{_ACCEPTED}
SELECT id, city_name, population, country_code FROM cities
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM cities) + row_number() OVER (ORDER BY submitted_at, change_id),
       city_name, pv, country_code FROM acc WHERE action = 'create'
"""
UPDATE_CITIES_SQL = f"""{_ACCEPTED},
u AS (SELECT id, arg_max({{'n': city_name, 'p': pv, 'c': country_code}}, (submitted_at, change_id)) AS u
      FROM acc WHERE action = 'update' GROUP BY id)
SELECT c.id, CASE WHEN u.u IS NULL THEN c.city_name ELSE u.u.n END AS city_name,
       CASE WHEN u.u IS NULL THEN c.population ELSE u.u.p END AS population,
       CASE WHEN u.u IS NULL THEN c.country_code ELSE u.u.c END AS country_code
FROM cities c LEFT JOIN u USING (id)
"""
DELETE_CITIES_SQL = f"""{_ACCEPTED}
SELECT id, city_name, population, country_code FROM cities
WHERE id NOT IN (SELECT id FROM acc WHERE action = 'delete')
"""
CITIES_UNKNOWN_COUNTRY_SQL = f"""
SELECT id, city_name, country_code,
       coalesce(upper(regexp_replace(country_code, {_BLANKS}, '', 'g')) IN (SELECT country_code FROM countries), false)
         AS fixable
FROM cities
WHERE country_code IS NULL OR country_code NOT IN (SELECT country_code FROM countries)
"""
COUNTRY_POPULATION_SQL = """
SELECT k.country_code, k.country_name, k.continent, count(c.id)::BIGINT AS cities,
       count(c.id) FILTER (WHERE c.population IS NULL)::BIGINT AS unknown_population,
       sum(c.population)::DECIMAL(38, 0) AS population,
       arg_max(c.id, (c.population, -c.id)) FILTER (WHERE c.population IS NOT NULL) AS largest_id
FROM cities c FULL JOIN countries k ON c.country_code = k.country_code GROUP BY ALL
"""
DEEP_CITY_PAGES_SQL = f"""
SELECT * FROM ({SORT_CITIES_SQL})
WHERE (position - 1) // 10 = (SELECT count(*) // 20 FROM cities)
"""
REPAIR_CITIES_SQL = f"""
WITH t AS (SELECT *, regexp_replace(city_name, {_BLANKS}, '', 'g') AS name,
                  upper(regexp_replace(country_code, {_BLANKS}, '', 'g')) AS code FROM cities),
r AS (SELECT *, CASE WHEN country_code IN (SELECT country_code FROM countries) THEN country_code
                     WHEN code IN (SELECT country_code FROM countries) THEN code ELSE country_code END AS mended FROM t)
SELECT id, name AS city_name, population, mended AS country_code,
       name IS DISTINCT FROM city_name OR mended IS DISTINCT FROM country_code AS repaired,
       CASE WHEN coalesce(name, '') = '' THEN 'missing_name'
            WHEN coalesce(population, -1) < 0 THEN 'bad_population'
            WHEN mended IS NULL OR mended NOT IN (SELECT country_code FROM countries) THEN 'unknown_country' END AS fault
FROM r
"""
