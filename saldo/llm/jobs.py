"""The operators applied to a folder of Parquet tables, each with its production parameters.

Every job takes (spark, folder), reads whole tables and returns one row per row
of its table unless it says otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.decontaminate import find_leaks
from saldo.llm.importance import draw_like
from saldo.llm.mixing import mix_documents
from saldo.llm.near_dedup import near_duplicates
from saldo.llm.personal_data import find_personal_data
from saldo.llm.quality import fit_rules, with_score
from saldo.llm.secret_scan import COMMON, find_secrets
from saldo.llm.sharding import shard_documents
from saldo.llm.site_lines import drop_site_lines
from saldo.llm.token_files import read_tokens, write_tokens
from saldo.llm.vector_dedup import link_vectors
from saldo.session import shared_dir

#: Shards of a training corpus.
SHARDS = 24
#: Weights of the sources by name, repeated over all of them.
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table, once the session has a shared folder for checkpoints."""
    shared_dir(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents out to shards of equal size; equal texts share a shard."""
    out = shard_documents(read(spark, folder, "documents"), SHARDS)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item; clean documents have no row."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in the documents."""
    found = find_personal_data(read(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def clean_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The text of the web pages without the lines that their site repeats."""
    return drop_site_lines(read(spark, folder, "pages"))


def tokenize_corpus(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the documents' token ids to a new folder beside the checkpoints, and check what can be read back."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs, out = read(spark, folder, "documents"), f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, out, tokenizer, end_id)
    return read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return link_vectors(read(spark, folder, "embeddings"), least=0.9)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the documents; a third of the labels, by document id, is held out of the fit."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scored = with_score(docs, fit_rules(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mix_documents(read(spark, folder, "documents"), SOURCE_WEIGHTS, most=3)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), size=4, least=80)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of passwords, keys and tokens in the documents; the digest is of the common kinds alone."""
    found, common = find_secrets(read(spark, folder, "documents")), [rule.kind for rule in COMMON]
    spans = lambda which: F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in common],
                        F.sha2(spans(of(*common)), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def draw_benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn by their likeness to the benchmark texts."""
    return draw_like(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
