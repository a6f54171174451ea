"""Corpus operators with their production settings, each as a function of `(spark, data_dir)`.

Each query returns an audit report with one row per document or page and digests instead of texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm import dataset, language_id, warc
from curbline.llm.columns import words
from curbline.llm.decontamination import find_leaks
from curbline.llm.licenses import scan_licenses
from curbline.llm.mixing import Mix, cyclic_weights
from curbline.llm.sharding import shard_documents
from curbline.llm.simhash import group_near_duplicates
from curbline.llm.stages import stage
from curbline.llm.substring_dedup import remove_repeated_windows
from curbline.llm.suffix_dedup import remove_repeated_bytes
from curbline.scratch import create_folder

SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)
NUM_SHARDS = 40


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating 20-word windows removes from each document."""
    deduped_df = remove_repeated_windows(dataset.documents(spark, data_dir), window=20)
    digest = F.sha2(F.array_join(words(F.col("kept_text")), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to new WARC files and read them back, resolving revisits to original payloads."""
    archive_dir = create_folder(spark, "archives")
    warc.write_archives(
        dataset.pages(spark, data_dir), archive_dir, least_revisit_bytes=100
    )
    records_df = warc.read_archives(spark, archive_dir).select(
        F.try_element_at("headers", F.lit(warc.PAGE_ID)).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return warc.resolve_revisits(
        stage(records_df).frame, "page_id", "bytes", "digest"
    ).select(
        "page_id",
        F.coalesce("original.bytes", "bytes").alias("payload_bytes"),
        F.coalesce("original.digest", "digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a third of the documents out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = dataset.documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = language_id.train(docs.where("NOT held_out"))
    predictions_df = language_id.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash (3-word shingles) and component (Hamming distance <= 2)."""
    grouped_df = group_near_duplicates(
        dataset.documents(spark, data_dir), shingle_words=3, radius=2
    )
    return grouped_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document."""
    return scan_licenses(dataset.documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot across 40 shards of nearly equal byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = dataset.documents(spark, data_dir).withColumn("text_crc32", checksum)
    return shard_documents(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix with source weights 1, 2, 3, 1, ..."""
    return Mix.of(
        dataset.documents(spark, data_dir), SOURCE_WEIGHTS, most_passes=3
    ).report()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status and its highest-coverage benchmark item."""
    leaks_df = find_leaks(
        dataset.documents(spark, data_dir), dataset.read_benchmark(spark, data_dir)
    )
    top_leak = F.expr(
        "get(leaks, int(array_position(leaks.coverage, array_max(leaks.coverage))) - 1)"
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        top_leak.item_id.alias("item_id"),
        top_leak.kind.alias("kind"),
        F.zeroifnull(top_leak.coverage).alias("coverage"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what dropping every repeated 200-byte substring removes from each document."""
    return remove_repeated_bytes(dataset.documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
