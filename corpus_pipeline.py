"""Prepare a corpus for language-model training, stage by stage.

Junk is rejected, one document of each group of near copies stays, documents
that contain benchmark passages go, secrets are blotted out, and the texts that
are left are tokenized.  Each stage is written to the shared folder and read
back, so a lost executor repeats one stage at most.

Documents with a null or empty text have no words and are rejected as junk.  Texts of
any length are read whole.  Of repeated rows one stays, like of other copies.  An
empty table gives an empty result.  Columns beyond those of documents pass through all stages
but the last, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldveil.llm.decontamination import drop_contaminated
from fieldveil.llm.frames import ROWS_AT_ONCE, documents, stored
from fieldveil.llm.jaccard_join import keep_one_of_each_group
from fieldveil.llm.piece_tokens import default_model, encode_documents
from fieldveil.llm.quality_rules import keep_good_documents
from fieldveil.llm.secret_scan import redact_secrets


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Also has the session hand Python workers fewer texts at once, as they may be long."""
    spark.conf.set(ROWS_AT_ONCE, "1000")
    return keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of every document that is left."""
    return encode_documents(docs, default_model(), decode=False, remembered=40_000).select("doc_id", "ids")


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage, all stages applied to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
