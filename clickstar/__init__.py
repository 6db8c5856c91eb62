"""clickstar: clickstream ETL and star-schema analytics on Apache Spark.

Web events arrive as JSON envelopes, either polled from an event feed in
five-minute windows or as a continuous stream. clickstar lands them in a raw
Parquet stage, cleans them (dedup, canonical countries, device and user-id
backfill, identity-conflict removal), loads a star schema with device, user,
location and calendar dimensions, and answers reports over it.

Every step is a ``DataFrame -> DataFrame`` function or a ``Column``
expression; sinks and load gates are the only steps that run Spark actions.
"""

__version__ = "0.1.0"
