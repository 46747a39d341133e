"""The operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.balanced_packing import pack_evenly
from adtrail.llm.chat import repaired_chats
from adtrail.llm.decontamination import benchmark_matches
from adtrail.llm.lexical_search import rank_documents
from adtrail.llm.licenses import license_notices
from adtrail.llm.main_text import extract_main_text
from adtrail.llm.near_duplicates import near_duplicates
from adtrail.llm.packing import cut_into_pieces, place_pieces
from adtrail.llm.repeats import remove_repeats
from adtrail.llm.staging import stage
from adtrail.llm.toxicity import learn, score_toxicity
from adtrail.llm.vector_search import top_matches
from adtrail.llm.whitening import whitened_components
from adtrail.sources.layers import read_table

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SPACELESS_TOKENIZER_FILE = "word_bpe_49k.json"
TOXIC_SCORE = 0.3


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = cut_into_pieces(read_table(spark, data_dir, "documents"), tokenizer_path())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(stage(digests, "pieces"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(docs, learn(docs, labels.where(~held_out)))
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses to earlier copies of its passages, with a checksum of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_notices(read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation in a legal order of turns, rendered turn by turn."""
    return repaired_chats(read_table(spark, data_dir, "conversations"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every vector."""
    return whitened_components(read_table(spark, data_dir, "embeddings"), components=16)


def balanced_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in near-equal sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack_evenly(read_table(spark, data_dir, "documents"), tokenizer_path(SPACELESS_TOKENIZER_FILE))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def lexical_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by the weight of their common terms."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
