"""From raw documents to encoded training data, stage by stage.

Every stage takes what its predecessor kept and returns documents with the
same columns; the last returns tokens.  ``run`` stores each stage's result as
Parquet before the next one starts, so no stage repeats the work of another.
A run that is given a work folder continues there where an earlier one stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm import bpe, language_id
from loanlake.llm.exact_dedup import exact_copies, normalised
from loanlake.llm.mixing import mix, mixed_stream
from loanlake.llm.queries import (
    MIX_PASSES,
    MIX_SHARE,
    MIX_WEIGHTS,
    SIMHASH_BITS,
    SIMHASH_WORDS,
    split_at_median,
    word_count,
)
from loanlake.llm.simhash_dedup import simhash_groups
from loanlake.llm.tables import complete_folder, delete_folder, read_table, text_or_empty
from loanlake.sources.store import fresh_dir

#: A document goes if its most likely language has less than this part of the way from an even chance to certainty.
#: Short or noisy texts score low in their own language; only texts in none score lower.
MIN_CERTAINTY = 1 / 15


def _only(documents: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """The documents whose ``key`` is in ``kept``, its only column; of rows that repeat a key, one stays."""
    same = Window.partitionBy("kept_key").orderBy(F.lit(1))
    found = documents.withColumn("kept_key", key).join(kept.toDF("kept_key").distinct(), "kept_key", "left_semi")
    numbered = found.withColumn("repeat_number", F.row_number().over(same))
    return numbered.where("repeat_number = 1").drop("repeat_number", "kept_key")


def _id_or_hash() -> Column:
    """``doc_id``, or a hash of the text for a document without one, so that such documents differ in any order."""
    return F.coalesce("doc_id", F.xxhash64(text_or_empty("text")))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach.

    If they teach only one, there is none to compare it with, and every text with letters stays."""
    model = language_id.train(docs)
    even = 1 / max(1, len(model.languages))
    least = even + (1 - even) * MIN_CERTAINTY
    judged = docs.withColumn("predicted_language", language_id.language_of("text", model))
    known = F.col("predicted_language.lang_pred") != language_id.UNDETERMINED
    return judged.where(known & (F.col("predicted_language.score") >= least)).drop("predicted_language")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest ``doc_id``; one without stays if none has any."""
    kept = exact_copies(*split_at_median(docs)).where("kept")
    # A struct that holds NULL equals another one, so documents without an id are found too.
    digest = F.unhex(F.sha2(normalised("text"), 256))
    return _only(docs, F.struct("doc_id", digest.alias("digest")), kept.select(F.struct("doc_id", "digest")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with similar fingerprints, keep the one with the smallest ``doc_id``; those without come last.

    Documents are grouped under a hash of id and text, so a missing id, or one that stands for two texts, links nothing."""
    key = F.xxhash64(F.struct("doc_id", text_or_empty("text").alias("text")))
    keyed = docs.select(key.alias("key"), F.col("doc_id").alias("own_id"), "text")
    groups = simhash_groups(keyed.select(F.col("key").alias("doc_id"), "text"), SIMHASH_WORDS, SIMHASH_BITS)
    first = F.min(F.struct(F.col("own_id").isNull(), "own_id", "key"))
    kept = (
        groups.select(F.col("doc_id").alias("key"), "component_id")
        .join(keyed.select("key", "own_id").distinct(), "key")
        .groupBy("component_id")
        .agg(first.alias("first"))
    )
    return _only(docs, key, kept.select("first.key"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the training mix, in training order; a document drawn twice comes twice."""
    sized = docs.select(_id_or_hash().alias("doc_id"), "source", word_count("text").alias("size"), F.struct("*").alias("document"))
    return mixed_stream(mix(sized, MIX_WEIGHTS, MIX_SHARE, MIX_PASSES)).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; a digest of the decoded tokens lets readers check what they decode."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.tokenizer_file(), decoded=True)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded mix.

    ``work`` is a folder that belongs to these documents.  Stages found complete
    there are not repeated, and nothing in it is deleted.  Without it, a stage's
    result is deleted once the next one is stored."""
    docs, stored = read_table(spark, sf_dir, "documents"), None
    for number, (name, stage) in enumerate(STAGES[:-1]):
        title = f"{number}-{name.replace(' ', '-')}"
        attempts = f"{work.rstrip('/')}/{title}" if work else None
        folder = complete_folder(spark, attempts) if attempts else None
        if not folder:
            folder = f"{attempts}/{uuid.uuid4().hex}" if attempts else fresh_dir(spark, f"corpus-{title}")
            stage(spark, docs, sf_dir).write.parquet(folder)
        if stored and not work:
            delete_folder(spark, stored)
        docs, stored = spark.read.parquet(folder), folder
    return STAGES[-1][1](spark, docs, sf_dir)
