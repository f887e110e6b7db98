"""Bulk changes to a keyed city table: validate forms, then insert, update, delete.

The city table is ``id, city_name, population, country_code`` and the change forms
are ``change_id, submitted_at, action, id, city_name, population, country_code`` with
the population still as typed. Forms act in the order ``(submitted_at, change_id)``.

Changes
and cities are joined and grouped on the city id, which is unique, so a country that
holds many cities never concentrates work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.functions.numbers import DIGITS_PATTERN, strict_long
from sparkloom.functions.text import strip_blanks
from sparkloom.operators.ordering import number_rows, number_within

CITY_COLUMNS = ["id", "city_name", "population", "country_code"]
ACTIONS = ("create", "update", "delete")


def _order_key() -> F.Column:
    return F.struct(F.col("submitted_at").alias("t"), F.col("change_id").alias("c"))


def validate_changes(changes: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds ``accepted``, ``reason`` and the parsed ``population_value``.

    Identical repeated forms count once. Checks, first failure wins: ``bad_action``,
    ``missing_id`` (update or delete without id), ``missing_name`` (create or update
    with a blank name), ``bad_population`` (not ASCII digits fitting 64 bits after
    trimming), ``unknown_country`` (not exactly an allowed code).
    """
    codes = countries.select(F.col("country_code").alias("_code")).distinct().withColumn("_known", F.lit(True))
    forms = changes.distinct()
    pop = strict_long(strip_blanks("population"), DIGITS_PATTERN)
    writes = F.col("action").isin("create", "update")
    checked = (forms.join(codes, forms["country_code"] == codes["_code"], "left")
               .withColumn("population_value", pop)
               .withColumn("reason", F.when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), "bad_action")
                           .when(F.col("action").isin("update", "delete") & F.col("id").isNull(), "missing_id")
                           .when(writes & F.coalesce(F.length(strip_blanks("city_name")) == 0, F.lit(True)),
                                 "missing_name")
                           .when(writes & F.col("population_value").isNull(), "bad_population")
                           .when(writes & F.col("_known").isNull(), "unknown_country"))
               .withColumn("accepted", F.col("reason").isNull())
               .drop("_code", "_known"))
    return checked


def accepted_creates(validated: DataFrame, cities: DataFrame) -> DataFrame:
    """Accepted creates with their new ids: the n-th in order gets ``max(id) + n``."""
    top = cities.agg(F.max("id").alias("m")).first()["m"] or 0
    creates = validated.where(F.col("accepted") & (F.col("action") == "create"))
    numbered = number_rows(creates, [F.col("submitted_at"), F.col("change_id")], "new_id", start=int(top))
    return numbered.select(F.col("new_id").alias("id"), "city_name",
                           F.col("population_value").alias("population"), "country_code",
                           "submitted_at", "change_id")


def insert(cities: DataFrame, validated: DataFrame) -> DataFrame:
    """The city table plus one row per accepted create."""
    new_rows = accepted_creates(validated, cities).select(*CITY_COLUMNS)
    return cities.select(*CITY_COLUMNS).unionByName(new_rows)


def _latest_updates(validated: DataFrame) -> DataFrame:
    updates = validated.where(F.col("accepted") & (F.col("action") == "update"))
    return updates.groupBy("id").agg(F.max_by(
        F.struct(F.col("city_name").alias("n"), F.col("population_value").alias("p"),
                 F.col("country_code").alias("c")), _order_key()).alias("u"))


def update(cities: DataFrame, validated: DataFrame) -> DataFrame:
    """Every city, with the values of its latest accepted update where it has one."""
    latest = _latest_updates(validated)
    joined = cities.join(latest, "id", "left")
    hit = F.col("u").isNotNull()
    return joined.select(
        "id",
        F.when(hit, F.col("u.n")).otherwise(F.col("city_name")).alias("city_name"),
        F.when(hit, F.col("u.p")).otherwise(F.col("population")).alias("population"),
        F.when(hit, F.col("u.c")).otherwise(F.col("country_code")).alias("country_code"))


def delete(cities: DataFrame, validated: DataFrame) -> DataFrame:
    """Every city whose id no accepted delete names."""
    # De-duplicated first (partially, per task), so a city named by many forms is one key.
    gone = validated.where(F.col("accepted") & (F.col("action") == "delete")).select("id").distinct()
    return cities.join(gone, "id", "left_anti").select(*CITY_COLUMNS)


def apply_changes(cities: DataFrame, validated: DataFrame) -> DataFrame:
    """The table after applying every accepted form one at a time, in order.

    Replaying forms one by one is a fold per city id, and it has a closed form. A row
    exists from its start (always, for a stored city; at its create, for a new one)
    until a delete after that start. Its values are those of the latest update after
    the start, else its starting values. Updates and deletes of an id that does not
    exist at their moment change nothing.

    Because ids of new cities are new, "the latest update after the start" is the
    latest update of the id if that one is after the start, and none otherwise; the
    same holds for deletes. So the forms are first reduced to one row per id (with
    partial aggregation, so a city with very many forms costs one row per task), and
    only then joined to the table, one row per id on each side.
    """
    created = accepted_creates(validated, cities)
    base = cities.select(*CITY_COLUMNS, F.lit(None).cast("struct<t:timestamp,c:bigint>").alias("start"))
    starts = base.unionByName(created.select(*CITY_COLUMNS, _order_key().alias("start")))
    acts = validated.where(F.col("accepted") & F.col("action").isin("update", "delete")).select(
        "id", "action", _order_key().alias("at"),
        F.struct(F.col("city_name").alias("n"), F.col("population_value").alias("p"),
                 F.col("country_code").alias("c")).alias("vals"))
    is_update = F.col("action") == "update"
    per_id = acts.groupBy("id").agg(
        F.max(F.when(F.col("action") == "delete", F.col("at"))).alias("deleted_at"),
        F.max(F.when(is_update, F.col("at"))).alias("updated_at"),
        F.max_by(F.when(is_update, F.col("vals")), F.when(is_update, F.col("at"))).alias("u"))
    after_start = F.col("start").isNull()
    final = (starts.join(per_id, "id", "left")
             .where(F.col("deleted_at").isNull() | ~(after_start | (F.col("deleted_at") > F.col("start")))))
    hit = F.col("u").isNotNull() & (after_start | (F.col("updated_at") > F.col("start")))
    return final.select(
        "id",
        F.when(hit, F.col("u.n")).otherwise(F.col("city_name")).alias("city_name"),
        F.when(hit, F.col("u.p")).otherwise(F.col("population")).alias("population"),
        F.when(hit, F.col("u.c")).otherwise(F.col("country_code")).alias("country_code"))


def audit(cities: DataFrame, validated: DataFrame) -> DataFrame:
    """Every accepted form that touched a city, in order, with the city's row after it.

    Returns ``id, step, change_id, submitted_at, action, city_name, population,
    country_code``. An id takes forms from its start to its first delete, so that delete is
    found first and each form is then judged alone, whatever number a city has.
    """
    at, day = _order_key(), F.floor(F.unix_micros("submitted_at") / 86_400_000_000)
    created = accepted_creates(validated, cities).withColumn("action", F.lit("create"))
    starts = (cities.select("id", F.lit(None).cast("struct<t:timestamp,c:bigint>").alias("start"))
              .unionByName(created.select("id", at.alias("start"))))
    later = validated.where(F.col("accepted") & F.col("action").isin("update", "delete")).select(
        "id", "change_id", "submitted_at", "action", "city_name", F.col("population_value").alias("population"),
        "country_code")
    after_start = F.col("start").isNull() | (F.col("at") > F.col("start"))
    deletes = later.where("action = 'delete'").select("id", at.alias("at")).distinct().join(starts, "id").where(after_start)
    lives = starts.join(deletes.groupBy("id").agg(F.min("at").alias("end")), "id", "left")
    gone = F.col("action") == "delete"
    touched = (later.withColumn("at", at).join(lives, "id")
               .where(after_start & (F.col("end").isNull() | (F.col("at") <= F.col("end"))))
               .select("id", "change_id", "submitted_at", "action",
                       *[F.when(~gone, F.col(c)).alias(c) for c in CITY_COLUMNS[1:]]))
    steps = touched.unionByName(created.select(touched.columns)).withColumn("day", day)
    return number_within(steps, "id", "day", ["submitted_at", "change_id"], "step").select(
        "id", "step", "change_id", "submitted_at", "action", *CITY_COLUMNS[1:])


def by_country(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Cities, unknown and total population and the largest city of each country.

    One more row, with null country columns, stands for all cities whose code is null or
    unknown, if there are any. Cities are summed by code before the join.
    """
    known = F.col("population").isNotNull()
    per_code = cities.groupBy(F.col("country_code").alias("code")).agg(
        F.count(F.lit(1)).alias("cities"), F.count(F.when(~known, 1)).alias("unknown_population"),
        F.sum(F.col("population").cast("decimal(20,0)")).alias("population"),
        F.max(F.when(known, F.struct("population", (-F.col("id")).alias("id")))).alias("largest"))
    return (per_code.join(countries, F.col("code") == F.col("country_code"), "full")
            .groupBy("country_code", "country_name", "continent").agg(
                F.coalesce(F.sum("cities"), F.lit(0)).alias("cities"),
                F.coalesce(F.sum("unknown_population"), F.lit(0)).alias("unknown_population"),
                F.sum("population").cast("decimal(38,0)").alias("population"),
                (-F.max("largest")["id"]).alias("largest_id")))


def row_text() -> Column:
    """A city's ``id name population code`` in lower case; a NULL field is empty text."""
    return F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CITY_COLUMNS]))


def search(cities: DataFrame, text: str) -> DataFrame:
    """Cities whose row text contains every search word, ignoring case."""
    cond = F.lit(True)
    for word in text.split():
        cond = cond & row_text().contains(F.lit(word.lower()))
    return cities.where(cond)


def unknown_country(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Cities whose code is NULL or not an allowed code, and whether trimming blanks
    and upper-casing would make it one."""
    codes = countries.select("country_code").distinct()
    known = codes.withColumnRenamed("country_code", "_k")
    fixed = codes.withColumnRenamed("country_code", "_f").withColumn("fixable", F.lit(True))
    unknown = cities.join(known, cities["country_code"] == known["_k"], "left_anti")
    return (unknown.join(fixed, F.upper(strip_blanks(unknown["country_code"])) == fixed["_f"], "left")
            .select("id", "city_name", "country_code",
                    F.coalesce(F.col("fixable"), F.lit(False)).alias("fixable")))


def repair(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Every city with blanks around its name removed and a fixable country code mended.

    Adds ``repaired`` and ``fault``, the first rule that the city still breaks:
    ``missing_name``, ``bad_population`` (missing or negative) or ``unknown_country``. A code
    is fixable if it is an allowed one but for case and blanks at its ends. Repairing again
    changes nothing.
    """
    codes = countries.select("country_code").distinct()
    known, mended = codes.select(F.col("country_code").alias("_known")), codes.select(F.col("country_code").alias("_mended"))
    name = strip_blanks("city_name")
    joined = (cities.join(known, F.col("country_code") == F.col("_known"), "left")
              .join(mended, F.upper(strip_blanks("country_code")) == F.col("_mended"), "left"))
    code = F.coalesce("_known", "_mended", "country_code")
    return joined.select(
        "id", name.alias("city_name"), "population", code.alias("country_code"),
        (~name.eqNullSafe(F.col("city_name")) | ~code.eqNullSafe(F.col("country_code"))).alias("repaired"),
        F.when(F.coalesce(F.length(name) == 0, F.lit(True)), "missing_name")
        .when(F.coalesce(F.col("population") < 0, F.lit(True)), "bad_population")
        .when(F.coalesce("_known", "_mended").isNull(), "unknown_country").alias("fault"))


def find_existing(cities: DataFrame, validated: DataFrame) -> DataFrame:
    """For every accepted create, the stored cities that it may repeat.

    Returns ``change_id, city_name, country_code, matches, match_id, edits``. A stored city
    matches if its code is the same and its name, without blanks at the ends and in lower
    case, is at most one edit away (a character inserted, deleted or replaced).

    Two such names become equal when at most one character is deleted from each, so names
    meet by an equality join on these shortened forms, and the edits are then counted. Equal
    names are grouped first: a name that very many cities or forms share is one row.
    """
    def shortened(name: str) -> Column:
        n = F.length(name)
        cut = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(
            F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, n)))
        return F.explode(F.array_distinct(F.array_append(cut, F.col(name)))).alias("short")

    plain = F.lower(strip_blanks("city_name"))
    forms = validated.where(F.col("accepted") & (F.col("action") == "create")).withColumn("form", plain)
    stored = (cities.select("id", "country_code", plain.alias("name")).where(F.length("name") > 0)
              .groupBy("country_code", "name").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")))
    asked = forms.select("country_code", "form").distinct()
    edits = F.levenshtein("form", "name")
    found = (asked.select("*", shortened("form")).join(stored.select("*", shortened("name")), ["country_code", "short"])
             .select("country_code", "form", "name", "n", "id").distinct()
             .withColumn("edits", edits).where("edits <= 1")
             .groupBy("country_code", "form").agg(F.sum("n").alias("matches"), F.min(F.struct("edits", "id")).alias("best")))
    return forms.join(found, ["country_code", "form"], "left").select(
        "change_id", "city_name", "country_code", F.coalesce("matches", F.lit(0)).alias("matches"),
        F.col("best.id").alias("match_id"), F.col("best.edits").alias("edits"))
