"""Corpus operators as ``(spark, data_dir) -> DataFrame`` queries. All except search return one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.llm import (
    bpe,
    corpus_bpe,
    lexical_search,
    licenses,
    mixing,
    quality_rules,
    repeats,
)
from coursemetrics.llm.frames import lean_staging, text_bytes
from coursemetrics.llm.license_templates import BASE_TEMPLATES
from coursemetrics.llm.merge_replay import MergeRanks
from coursemetrics.llm.minhash import MinHash
from coursemetrics.llm.near_duplicates import with_components
from coursemetrics.llm.ppm import bits_per_byte, train_ppm
from coursemetrics.llm.quality_classifier import co_train_and_score
from coursemetrics.llm.scoring import score_texts, train_unigrams
from coursemetrics.llm.toxicity import train_toxicity_model, with_toxicity
from coursemetrics.storage.workspace import materialise

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``(doc_id, label)`` from the labels table, where ``label_col`` is ``quality`` or ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("label")
    )


def read_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def read_ranks(folder: str | None = None) -> MergeRanks:
    """Load the byte-level BPE merge ranks from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return MergeRanks.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good, from the co-trained views combined and individually."""
    scores = co_train_and_score(
        read_documents(spark, data_dir), read_labels(spark, data_dir, "quality")
    )
    return scores.select("doc_id", "score", "kept", "content_score", "metadata_score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document quotes. The ``base`` columns cover only the three most common license names."""
    matches = F.col("licenses")
    base_matches = F.filter(
        matches,
        lambda match: match["template"].isin(
            [template.name for template in BASE_TEMPLATES]
        ),
    )
    return licenses.with_licenses(
        read_documents(spark, data_dir).withColumn("n_words", licenses.word_count())
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and most toxic sentence, holding out 20% from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0)
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    most_toxic = F.array_max(
        F.transform(
            "offending", lambda match: F.struct(match["score"], match["sentence"])
        )
    )
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
        most_toxic["sentence"].alias("worst_sentence"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings, and checksum the remainder.

    Many duplicate 50-word passages are shorter than that, so a second pass removes duplicate 256-byte substrings
    from the remainder. ``text`` is the document after both passes, and ``n_cut`` is the total bytes removed.
    """
    first_pass = repeats.with_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
        repeats.remaining_text().alias("text"),
    )
    with lean_staging(spark):
        first_pass = materialise(first_pass)
    second_pass = repeats.with_repeated_spans(
        first_pass, repeats.PASSAGE_BYTES
    ).withColumn("text", repeats.remaining_text())
    return second_pass.selectExpr(
        "* EXCEPT (text, spans)",
        "n_bytes - octet_length(ifnull(text, '')) AS n_cut",
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures and its results for the base rules and the full rule set."""
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.apply_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        _join_sorted_distinct(F.col("failed_rules")).alias("failed_rules"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and a unigram baseline, holding out 20% from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", _in_fold(1).alias("held_out")
    )
    with lean_staging(spark) as stage:
        unigram_model = train_unigrams(docs.filter("NOT held_out"), stage=stage)
        scored = score_texts(
            docs,
            {
                "words": unigram_model,
                "ppm": train_ppm(docs.filter("NOT held_out"), stage=stage),
            },
        )
    return scored.select(
        "doc_id",
        "held_out",
        F.col("words.n_events").alias("n_tokens"),
        F.col("words.n_seen").alias("n_known"),
        F.lit(unigram_model.total).cast("long").alias("train_tokens"),
        F.col("words.log_probability").alias("base_score"),
        F.col("ppm.log_probability").alias("score"),
        bits_per_byte(F.col("ppm")).alias("bits_per_byte"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of the token ids and the decoded text."""
    vocabulary = read_vocabulary()
    return bpe.with_token_ids(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode_text(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their four-word shingles."""
    grouped = with_components(read_documents(spark, data_dir), MinHash(shingle_words=4))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words from each document to a corpus-sized mix with cyclic source weights 5, 2, 1, 5, ..."""
    doc_sizes = materialise(
        mixing.with_sizes(read_documents(spark, data_dir)).select(
            "doc_id", "source", "size", "draw"
        )
    )
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.with_allocated_words(doc_sizes, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, as candidates for contamination checks."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").selectExpr(
        "item_id AS query_id", "text"
    )
    return lexical_search.search(
        read_documents(spark, data_dir), items
    ).withColumnRenamed("query_id", "item_id")


def corpus_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count using the corpus lexicon, with checksums of packed ids and decoded bytes."""
    ranks = read_ranks()
    return corpus_bpe.with_corpus_token_ids(
        read_documents(spark, data_dir), ranks
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(corpus_bpe.pack_token_ids(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(corpus_bpe.decode_bytes(F.col("ids"), ranks), 256).alias(
            "decoded_sha256"
        ),
    )


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of five folds. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def _join_sorted_distinct(names: Column) -> Column:
    return F.concat_ws(",", F.sort_array(F.array_distinct(names)))
