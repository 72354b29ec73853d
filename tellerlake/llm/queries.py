"""Queries that run each corpus operator on a full table with production settings, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from tellerlake.llm import (
    curriculum,
    host_quality,
    html_text,
    lm_scoring,
    minhash_join,
    resharding,
    secret_scan,
    substring_dedup,
    warc,
    winnowing,
)
from tellerlake.llm.corpus import or_empty, read_table
from tellerlake.sources.scratch import scratch_dir

NUM_SHARDS = 8
FOLDS, HELD_OUT_FOLD = 7, 2


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the regex matches."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.RandomnessModel.fit(secret_scan.weakly_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.scan_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance shards by byte size and return each document's shard, slot, and stored text size and checksum."""
    sharded = resharding.shard_documents(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, scratch_dir(spark)
    )
    return sharded.select(
        "doc_id",
        resharding.row_size().alias("size"),
        crc32(or_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions, ordered by first position."""
    docs = read_table(spark, data_dir, "documents")
    scheduled = curriculum.assign_training_positions(
        docs,
        curriculum.assign_round_robin_schedules(docs),
        carried=["doc_id", "source"],
    )
    sampled_words = col("size") * size("positions")
    report = scheduled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "positions",
    )
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and return one row per record read back."""
    work_dir = scratch_dir(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{work_dir}/monolithic")
    manifest = warc.normalize_archives(
        spark, f"{work_dir}/monolithic", f"{work_dir}/seekable"
    )
    # A revisit record has no payload, so use the original's length and digest as declared in its headers.
    is_response = col("record_type") == "response"
    declared_bytes = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = substring_index("payload_digest", ":", -1)
    return warc.read_records(warc.read_index(manifest)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, warc.sha1_base32("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans removed as duplicates of 200+ bytes, and hash the remaining text."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return minhash_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using language models trained with one fold of the document ids held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return lm_scoring.score_texts(
        read_table(spark, data_dir, "documents"), held_out=fold == HELD_OUT_FOLD
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality rules."""
    evaluated = host_quality.evaluate_documents(
        read_table(spark, data_dir, "documents")
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark items, and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return winnowing.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
