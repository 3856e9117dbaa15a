"""Corpus preprocessing pipeline: quality filtering, document and passage deduplication, mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns, regardless of their names. Empty input produces empty output.
Texts of any length are processed in full, and rows are never dropped for having a null id.
``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``, and ``TOKENIZER_DIR`` points to the
vocabulary directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.llm import bpe, mixing, repeats
from coursemetrics.llm.frames import text_bytes
from coursemetrics.llm.near_duplicates import drop_near_duplicates
from coursemetrics.llm.quality_classifier import train_quality_model, with_quality
from coursemetrics.llm.queries import (
    SOURCE_WEIGHTS,
    read_documents,
    read_labels,
    read_vocabulary,
)
from coursemetrics.storage.workspace import materialise, staging


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including null, empty and blank texts.

    A score of exactly 0.5 passes. Without labels, all non-blank texts pass. Duplicate rows get the same result.
    """
    model = train_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    return _unpack_documents(
        with_quality(_pack_documents(docs), model).filter("kept"),
        F.col("text"),
        changed=F.lit(False),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (five-word shingle similarity >= 0.8), keeping the lowest id in each cluster.

    Duplicate rows are reduced to one. Rows with null, empty or blank text are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated passage, and drop documents that become empty.

    No occurrence is retained, so all copies of a duplicate row are dropped. Null, empty and short texts are unchanged.
    """
    spans_df = repeats.with_repeated_spans(_pack_documents(docs), repeats.PASSAGE_BYTES)
    is_fully_repeated = F.exists(
        "spans", lambda span: span["end"] - span["start"] == F.length(text_bytes())
    )
    return _unpack_documents(
        spans_df.filter(~is_fully_repeated),
        repeats.remaining_text(),
        changed=F.size("spans") > 0,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2, 1, using the input word count as the total budget.

    A document is used at most three times, each as a separate row with the same id. Null is treated as its
    own source, and documents with no words are dropped. Duplicate input rows count separately.
    The document that exhausts a source's budget is truncated at a word boundary.
    """
    sized_df = mixing.with_sizes(_pack_documents(docs))
    plan = mixing.plan_mix(sized_df, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    mixed_df = mixing.expand_mix(
        mixing.with_allocated_words(sized_df, plan).withColumn(
            "full_size", F.col("size")
        )
    )
    return _unpack_documents(
        mixed_df, F.col("text"), changed=F.col("size") < F.col("full_size")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text as token ``ids`` and flag whether they decode back to the original.

    All rows are kept, and duplicates get identical ids. Null and empty texts produce no tokens.
    Ties between pairs are merged leftmost first.
    """
    encoded_df = bpe.with_round_trip(docs, read_vocabulary())
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", "round_trip"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each result to shared storage. Only the final output is retained."""
    *cleaning_stages, (_, final_step) = STAGES
    docs = read_documents(spark, sf_dir)
    with staging(spark) as stage:
        for _, step in cleaning_stages:
            docs = stage(step(spark, docs, sf_dir))
        return materialise(final_step(spark, docs, sf_dir))


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and nest the original row, with its text blanked, in ``document``.

    Nesting prevents name collisions between the original columns and the operators' output columns.
    """
    document = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", "source", "lang", document.alias("document"))


def _unpack_documents(packed_df: DataFrame, text: Column, changed: Column) -> DataFrame:
    """Restore the original columns with the given ``text``, recomputing ``n_chars`` where ``changed`` is true."""
    n_chars = F.when(changed, F.length(text)).otherwise(F.col("document.n_chars"))
    document = F.col("document").withField("text", text).withField("n_chars", n_chars)
    return packed_df.select(document.alias("document")).select("document.*")
