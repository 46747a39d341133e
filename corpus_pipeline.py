"""From raw documents to packed training sequences.

Each stage gets what its predecessor kept, as a stored table, and returns the
documents that go on; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.decontamination import drop_contaminated
from adtrail.llm.jobs import TOXIC_SCORE, tokenizer_path
from adtrail.llm.near_duplicates import near_duplicates
from adtrail.llm.packing import pack_documents
from adtrail.llm.repeats import remove_repeats
from adtrail.llm.staging import stage
from adtrail.llm.toxicity import drop_toxic, learn
from adtrail.sources.layers import read_table

#: Near-duplicates share so many hundredths of their five-word shingles.
SIMILARITY = 80


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model learned from ``labels`` doesn't find toxic."""
    return drop_toxic(docs, learn(docs, read_table(spark, data_dir, "labels")), TOXIC_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates; of repeated rows, one."""
    groups = near_duplicates(docs, percent=SIMILARITY)
    kept = docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return kept.dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the passages that an earlier one holds; untouched texts keep their line breaks."""
    cut = remove_repeats(docs).where("n_removed > 0").select("doc_id", "text_key", F.col("text").alias("_rest"))
    cut = cut.dropDuplicates(["doc_id", "text_key"]).alias("c")
    rows = docs.withColumn("_key", F.xxhash64("text")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d._key") == F.col("c.text_key"))
    new = {"text": F.coalesce("_rest", "d.text"), "n_chars": F.coalesce(F.char_length("_rest"), "d.n_chars")}
    kept = [new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col(f"d.`{f.name}`") for f in docs.schema]
    return rows.join(cut, same, "left").select(kept)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in sequences of 2048."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name)
    return docs
