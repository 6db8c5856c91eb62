"""Country normalization and enrichment from a country reference table.

The reference table has columns ``alpha2, alpha3, numeric_code, name,
official_name, continent``. It is small and does not grow with the events; a
bounded count proves it small, and lookups broadcast it, so the event side
never moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Label for a country code that is NULL or matches no country.
UNKNOWN = "Unknown"

# Columns of the reference table a raw value may match, ignoring case.
ALIAS_COLUMNS = ("alpha2", "alpha3", "numeric_code", "name", "official_name")


def country_aliases(country_codes: DataFrame) -> DataFrame:
    """``(alias, country)``: every lower-cased code or name of a country, once.

    Should two countries share an alias, the least name wins, so a lookup never
    multiplies rows.
    """
    aliases = country_codes.select(
        F.col("name").alias("country"),
        F.explode(F.array(*[F.lower(F.col(c)) for c in ALIAS_COLUMNS])).alias("alias"),
    ).where(F.col("alias").isNotNull())
    return aliases.groupBy("alias").agg(F.min("country").alias("country"))


def normalize_country(
    df: DataFrame,
    country_codes: DataFrame,
    source: str = "country_code",
    target: str = "country",
    on_unknown: str = "label",
) -> DataFrame:
    """Replace ``source`` by ``target``, the canonical name of the matching country.

    A value matches when it equals a code or name ignoring case (Unicode lower
    case on both sides), untrimmed. NULL or no match gives 'Unknown', or raises
    with ``on_unknown="raise"``. ``target`` takes ``source``'s position.
    """
    if on_unknown not in ("label", "raise"):
        raise ValueError("on_unknown must be 'label' or 'raise'")
    aliases = country_aliases(country_codes).select(F.col("alias").alias("_alias"), F.col("country").alias("_country"))
    joined = df.withColumn("_alias", F.lower(F.col(source))).join(aliases, "_alias", "left")
    if on_unknown == "label":
        value = F.coalesce(F.col("_country"), F.lit(UNKNOWN))
    else:
        value = F.when(F.col("_country").isNotNull(), F.col("_country")).otherwise(
            F.raise_error(F.concat(F.lit("unknown country code: "), F.coalesce(F.col(source), F.lit("NULL"))))
        )
    out = [value.alias(target) if c == source else F.col(c) for c in df.columns]
    return joined.select(*out)


def country_attributes(country_codes: DataFrame) -> DataFrame:
    """``(country, continent, official_country_name)`` per country, plus the 'Unknown' label.

    The official name falls back to the short name where a country has none.
    """
    known = country_codes.groupBy(F.col("name").alias("country")).agg(
        F.min("continent").alias("continent"),
        F.min(F.coalesce(F.col("official_name"), F.col("name"))).alias("official_country_name"),
    )
    unknown = known.sparkSession.createDataFrame(
        [(UNKNOWN, UNKNOWN, UNKNOWN)], "country string, continent string, official_country_name string"
    )
    return known.unionByName(unknown).groupBy("country").agg(
        F.min("continent").alias("continent"), F.min("official_country_name").alias("official_country_name")
    )
