"""From raw documents to training shards.

Each stage takes (spark, docs, folder), where ``docs`` are the documents that the
stage before it kept and ``folder`` holds the other tables.  ``run`` writes the
result of every stage to the shared folder and reads it again, so a lost executor
never costs more than the stage it was in.

Documents may have any other columns, which stay with them.  Null and empty texts, repeated rows
and an empty table are allowed in every stage.

The stages join on ``corpus_row_key``, which the first one adds: it also tells documents apart
whose ``doc_id`` is null or repeated.  Copies that the mix makes of a document share it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.decontaminate import drop_leaking
from saldo.llm.jobs import SHARDS, SOURCE_WEIGHTS, read
from saldo.llm.mixing import mix_documents
from saldo.llm.near_dedup import near_duplicates
from saldo.llm.quality import fit_rules, with_score
from saldo.llm.sharding import shard_documents
from saldo.session import shared_dir


#: Tells documents apart from the first stage to the last.
ROW_KEY = "corpus_row_key"
#: Ids that are sent to every executor at most; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def _stored_ids(ids: DataFrame) -> DataFrame:
    """The ids, stored; few of them are joined without a shuffle of the documents."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a unique ``corpus_row_key``: the ``doc_id`` where it is unique, and numbers above all of them for other rows.

    The numbers may differ each time the table is read, so store it before a join.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    above = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    repeated = _stored_ids(ids.where("n > 1 and doc_id is not null").select(F.col("doc_id").alias("_repeated")))
    rows = docs.join(repeated, F.col("doc_id") == F.col("_repeated"), "left").withColumn("_number", F.monotonically_increasing_id())
    odd = F.col("doc_id").isNull() | F.col("_repeated").isNotNull()
    return rows.withColumn(ROW_KEY, F.when(odd, F.col("_number") + F.lit(above)).otherwise(F.col("doc_id"))).drop("_repeated", "_number")


def _stored(docs: DataFrame) -> DataFrame:
    return docs if ROW_KEY in docs.columns else with_row_key(docs).checkpoint()


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the quality labels scores below 0.5."""
    model = fit_rules(docs, read(spark, folder, "labels"))
    return with_score(with_row_key(docs), model, score="_quality").where(F.col("_quality") >= 0.5).drop("_quality")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest key of each group of near-duplicates."""
    shared_dir(spark)
    docs = _stored(docs)
    copies = _stored_ids(near_duplicates(docs, key=ROW_KEY).where(~F.col("kept")).select(ROW_KEY))
    return docs.join(copies, ROW_KEY, "left_anti").select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = _stored(docs)
    return drop_leaking(docs, read(spark, folder, "benchmark"), key=ROW_KEY).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of the words."""
    shared_dir(spark)
    docs = _stored(docs)
    copies = mix_documents(docs, SOURCE_WEIGHTS, key=ROW_KEY).where("copies > 0")
    copies = copies.select(ROW_KEY, F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return docs.join(copies.select(ROW_KEY), ROW_KEY).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard and slot of each copy, in the place of columns of these names."""
    shared_dir(spark)
    docs = _stored(docs)
    places = shard_documents(docs, SHARDS, key=ROW_KEY).select(ROW_KEY, "shard", "slot")
    return docs.drop("shard", "slot").dropDuplicates([ROW_KEY]).join(places, ROW_KEY).drop(ROW_KEY)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_first_copies),
    ("benchmark decontamination", keep_unseen),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents table."""
    docs, out = read(spark, folder, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
