"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept. :func:`run` writes
every stage's result to the shared checkpoint folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.mixing import TARGETS, mix_to_targets, quality_domains
from clickstar.llm.ngram_join import near_duplicates
from clickstar.llm.packing import default_tokenizer, pack_documents
from clickstar.llm.personal_data import mark_personal_data, redact
from clickstar.llm.quality_rules import judge_quality
from clickstar.session import materialize, read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id."""
    groups = near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    redacted = redact(mark_personal_data(docs, spans="_spans"), spans="_spans")
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for a mix of mostly clean text."""
    mix = mix_to_targets(docs, quality_domains(read_table(spark, sf_dir, "labels")), TARGETS)
    return docs.join(mix.where("copies > 0").select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_poor_text),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
