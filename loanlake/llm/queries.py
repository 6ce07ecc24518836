"""Corpus jobs over stored tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import bpe, language_id
from loanlake.llm.chat_format import format_conversations, read_back, table_turns
from loanlake.llm.embedding_dedup import similar_vectors
from loanlake.llm.exact_dedup import exact_copies
from loanlake.llm.merkle import audit_records, record_digest
from loanlake.llm.mixing import mix
from loanlake.llm.personal_data import KINDS, learn_potentials, personal_data
from loanlake.llm.quality import judge_quality
from loanlake.llm.sharding import rendezvous_shard, shard_records
from loanlake.llm.simhash_dedup import simhash_groups
from loanlake.llm.substring_dedup import remove_repeats
from loanlake.llm.tables import WORD, read_table, settle, text_or_empty

#: Mixing: weights that sources take in turn, the share of all tokens to draw, and passes over a source.
MIX_WEIGHTS, MIX_SHARE, MIX_PASSES = (5, 2, 1), 1.5, 2

SHARDS = 16

#: Vectors link from this cosine on.
EMBEDDING_COSINE = 0.9

#: SimHash: words per shingle and the largest number of differing bits.
SIMHASH_WORDS, SIMHASH_BITS = 3, 3


def word_count(text: str) -> Column:
    """Number of words parted by ASCII white space; 0 for NULL."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def split_at_median(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents up to the median ``doc_id``, and all others."""
    middle = documents.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return documents.where(early), documents.where(~early)


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays.

    The earlier half of the documents is the history that the later half is
    looked up in; the result does not depend on where that line is."""
    history, arrivals = split_at_median(read_table(spark, folder, "documents"))
    return exact_copies(history, arrivals).select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 equal shards, and its shard if there were one more."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return shard_records(documents, "doc_id", [1.0] * SHARDS).select(
        "record.doc_id", "record.size", "record.text_crc32", F.lit("key").alias("law"), "shard", "slot", "record.grown_shard"
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    documents = read_table(spark, folder, "documents")
    sized = settle(documents.select("doc_id", "source", word_count("text").alias("size")))
    taken = (F.size("times") * F.col("record.size")).cast("long").alias("taken")
    return mix(sized, MIX_WEIGHTS, MIX_SHARE, MIX_PASSES).select("record.doc_id", "record.size", "source_size", "target", taken)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and prove by digests what a reader gets back from the result."""
    read = read_back(format_conversations(table_turns(conversations)))
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns_text", 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates and the group it belongs to."""
    return similar_vectors(read_table(spark, folder, "embeddings"), EMBEDDING_COSINE)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The other quarter, chosen by a checksum of ``doc_id``, is marked ``held_out``."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.train(documents.where(~held_out))
    predicted = language_id.language_of("text", model).alias("predicted")
    return documents.select("doc_id", held_out.alias("held_out"), predicted).select("doc_id", "held_out", "predicted.*")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans.

    Spans read ``kind:start:end``, by kind and then by place, joined by commas."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = documents.select("doc_id", personal_data("text", learn_potentials(documents)).alias("data")).select(
        "doc_id", "data.found", F.concat("data.found", "data.added").alias("every")
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(column: str) -> Column:
        order = F.array(*map(F.lit, KINDS))
        by_place = F.array_sort(
            F.transform(column, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
        )
        return F.array_join(F.transform(by_place, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return spans.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed("found"), 256).alias("base_sha256"),
        listed("every").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier in the corpus."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every encoded text, and of what decoding gives back."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(documents, bpe.tokenizer_file(), decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    groups = simhash_groups(read_table(spark, folder, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What fixed rules and the n-gram model find in every document, and whether it is kept."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def manifest_audit(documents: DataFrame, received_text: str) -> DataFrame:
    """List all documents in a manifest, one tree per language, and check the texts in ``received_text`` against it."""
    fields = ("doc_id", "source", "lang", "n_chars")
    records = documents.select(
        F.col("doc_id").alias("key"),
        F.col("lang").alias("group"),
        record_digest(*fields, "text").alias("leaf"),
        record_digest(*fields, received_text).alias("received"),
    )
    return audit_records(records).select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
