"""Split the feed into code tables, a location dimension, a report fact and a bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.cleanse import cleanse_columns, cleanse_feed
from blotter.operators.keys import rank_keys
from blotter.schema import CODE_TABLES, OFFENCE_SLOTS, REPORT_COLUMNS, CodeTable


def code_pairs(feed: DataFrame, table: CodeTable) -> DataFrame:
    """Distinct (code, description) pairs of a code table; null codes dropped, null texts kept."""
    return (
        feed.select(F.col(table.feed_code).alias(table.key), F.col(table.feed_value).alias(table.value))
        .where(F.col(table.key).isNotNull())
        .distinct()
    )


def greatest_texts(pairs: DataFrame, keys: list[str], text: str) -> DataFrame:
    """The greatest non-null ``text`` of each of ``keys`` (null if none).

    Spark sorts all rows to find a greatest text, so only distinct ones are handed on. Without the repartitioning
    the optimizer takes ``distinct`` out again, as it can't change a maximum.
    """
    return pairs.distinct().repartition(*keys).groupBy(*keys).agg(F.max(text).alias(text))


def resolved_codes(feed: DataFrame, table: CodeTable) -> DataFrame:
    """One row per non-null code with its greatest non-null description (null if none)."""
    return greatest_texts(code_pairs(feed, table), [table.key], table.value)


def resolve_code_conflicts(feed: DataFrame) -> DataFrame:
    """All five code tables reduced to one description per code, as (table_name, code, description), in one pass over the feed."""
    pairs = [
        F.struct(F.lit(name).alias("table_name"), F.col(t.feed_code).cast("string").alias("code"), F.col(t.feed_value).alias("description"))
        for name, t in CODE_TABLES.items()
    ]
    coded = feed.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*").where(F.col("code").isNotNull())
    return greatest_texts(coded, ["table_name", "code"], "description")


def code_table(codes: DataFrame, table: CodeTable) -> DataFrame:
    """One code table out of the rows of :func:`resolve_code_conflicts`."""
    own = codes.where(F.col("table_name") == table.name)
    return own.select(F.col("code").cast(table.key_type).alias(table.key), F.col("description").alias(table.value))


def location_keys(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Rank key of every normalized address over all lines: (location_name, location_id, lines).

    ``lines`` are raw feed lines; the null address is one value and, if present, takes key 1.
    """
    names = lines.select(cleanse_columns()["location_name"].alias("location_name"))
    return rank_keys(names, "location_name", key="location_id", count="lines", buckets=buckets)


def dim_location(keys: DataFrame) -> DataFrame:
    """The location table: each non-null name with its rank key. Other keys are not shifted."""
    return keys.where(F.col("location_name").isNotNull()).select(
        F.col("location_id").alias("location_id_pk"), "location_name"
    )


def report_rows(survivors: DataFrame) -> DataFrame:
    """Cleansed report columns of surviving lines, with the address name instead of its key.

    Also carries ``crm_cd`` (the primary offence) and ``extract_no`` for analyses.
    """
    c = cleanse_feed(survivors)
    return c.select(
        F.col("dr_no").alias("report_id_pk"),
        "date_reported",
        "date_occured",
        "victim_age",
        "victim_sex",
        "victim_decent",
        F.col("area").alias("area_id_fk"),
        F.col("premis_cd").alias("premisis_id_fk"),
        F.col("weapon_used_cd").alias("weapon_id_fk"),
        F.col("status").alias("status_code"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "location_name",
        "crm_cd",
        "extract_no",
    )


def attach_location_key(reports: DataFrame, location: DataFrame) -> DataFrame:
    """Report columns with ``location_id_fk`` = the smallest key holding the report's address name.

    A null or unknown address gives a null key. The hot-address skew of this join is
    split by adaptive execution's skew-join handling; the location side has one row per name.
    """
    names = location.where(F.col("location_name").isNotNull()).groupBy("location_name").agg(
        F.min("location_id_pk").alias("location_id_fk")
    )
    joined = reports.join(names, "location_name", "left")
    return joined.select(*REPORT_COLUMNS)


def bridge_crime_report(survivors: DataFrame, known_codes_from: DataFrame) -> DataFrame:
    """(report, offence) pairs from the four slots of each surviving line.

    A slot code counts only if it is the primary offence (``crm_cd``) of some line of
    ``known_codes_from``. Pairs are distinct: a code in two slots gives one row.
    """
    slots = survivors.select(
        F.col("dr_no").alias("report_id_fk"),
        F.explode(F.array(*[F.col(s) for s in OFFENCE_SLOTS])).alias("crime_id_fk"),
    ).where(F.col("crime_id_fk").isNotNull() & F.col("report_id_fk").isNotNull())
    known = known_codes_from.select(F.col("crm_cd").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    return slots.join(known, slots["crime_id_fk"] == known["_code"], "left_semi").distinct()
