"""The full refresh in recorded steps, and an account of what became of every fetched event.

Rows without an event name, time or visitor are set aside before cleaning. The clean
stage also keeps the rows that cleaning deletes, so each landed row can be found again:
loaded, deleted, repeated or set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar import schemas
from clickstar.operators.identity import keep_consistent
from clickstar.plans.clean import filled_events
from clickstar.plans.refresh import load_warehouse
from clickstar.plans.reports import report_tables
from clickstar.sources import exports, stages
from clickstar.sources.landings import LandedFeed
from clickstar.sources.ledger import Ledger, files_version
from clickstar.sources.warehouse import Warehouse

JUDGED = T.StructType([*schemas.CLEAN.fields, T.StructField("kept", T.BooleanType())])


def is_complete() -> Column:
    """True for rows that can become facts."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in schemas.EVENT_KEY])


def refresh_in_steps(
    ledger: Ledger, responses: DataFrame, country_codes: DataFrame, holiday_rules: DataFrame
) -> dict[str, str]:
    """Land, set aside, clean, load and report; returns the folder of each step.

    All three tables must be read straight from files. A run that was stopped
    continues with the step it was in, and a run over unchanged files does nothing.
    """
    spark = ledger.spark
    countries, rules = files_version(country_codes), files_version(holiday_rules)
    raw = ledger.step("raw", [files_version(responses)], lambda path: LandedFeed(spark, path).land(responses))
    landed = LandedFeed(spark, raw).rows()
    quarantine = ledger.step("quarantine", [raw], landed.where(~is_complete()).write.parquet)

    def clean_rows(path: str) -> None:
        filled = filled_events(landed.where(is_complete()), country_codes)
        judged = filled.select(*schemas.CLEAN_COLUMNS, keep_consistent().alias("kept"))
        judged.write.partitionBy("kept").parquet(path)

    clean = ledger.step("clean", [raw, countries], clean_rows)

    def load(path: str) -> None:
        kept = stages.read_stage(spark, clean, JUDGED).where("kept").drop("kept")
        load_warehouse(spark, kept, country_codes, holiday_rules, path)

    warehouse = ledger.step("warehouse", [clean, countries, rules], load)
    reports = ledger.step(
        "reports", [warehouse], lambda path: exports.export_reports(report_tables(Warehouse(spark, warehouse).star()), path)
    )
    return {"raw": raw, "quarantine": quarantine, "clean": clean, "warehouse": warehouse, "reports": reports}


def account_for_events(ledger: Ledger, steps: dict[str, str]) -> DataFrame:
    """Landed rows by ``event_date`` and ``outcome``, counted in the tables that the ``steps`` stored.

    Outcomes: 'incomplete' (set aside), 'repeat' (collapsed into an equal row),
    'conflict' (deleted, as its account is not the visitor's latest) and 'loaded'
    (a fact row). A negative number of repeats would mean that cleaning made up rows.
    """
    spark = ledger.spark
    landed = LandedFeed(spark, steps["raw"]).rows().where(is_complete())
    judged = stages.read_stage(spark, steps["clean"], JUDGED)
    star = Warehouse(spark, steps["warehouse"]).star()
    per_moment = star["events"].groupBy(F.col("event_date_key").alias("id")).agg(F.count(F.lit(1)).alias("n"))

    def count(rows: DataFrame, outcome: str, sign: int = 1) -> DataFrame:
        per_day = rows.groupBy(F.to_date("time").alias("event_date")).agg(F.count(F.lit(1)).alias("n"))
        return per_day.select("event_date", F.lit(outcome).alias("outcome"), F.col("n") * F.lit(sign))

    parts = [
        count(spark.read.schema(schemas.RAW).parquet(steps["quarantine"]), "incomplete"),
        count(landed, "repeat"),
        count(judged, "repeat", -1),
        count(judged.where("NOT kept"), "conflict"),
        per_moment.join(star["event_date"].hint("merge"), "id", "left").select(F.col("date"), F.lit("loaded"), "n"),
    ]
    total = reduce(DataFrame.union, parts).toDF("event_date", "outcome", "n").groupBy("event_date", "outcome")
    return total.agg(F.sum("n").alias("nrows")).where("nrows != 0")
