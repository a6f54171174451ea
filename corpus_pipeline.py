"""Build training shards from raw documents using the `curbline.llm` operators.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory. All stages but
the last return rows of `docs` without modifying them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm import dataset, language_id
from curbline.llm.decontamination import drop_contaminated
from curbline.llm.mixing import Mix
from curbline.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from curbline.llm.sharding import shard_documents
from curbline.llm.simhash import drop_near_duplicates
from curbline.llm.stages import stage
from curbline.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the labelled languages."""
    prediction = language_id.predict_language(F.col("text"), language_id.train(docs))
    return docs.where(~prediction.rejected)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy, quote or paraphrase an item of the dataset's benchmark."""
    return drop_contaminated(docs, dataset.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, using a document at most three times."""
    return Mix.of(docs, SOURCE_WEIGHTS, most_passes=3).documents()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, adding `size`, `shard` and `slot`."""
    return shard_documents(docs, NUM_SHARDS)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = dataset.documents(spark, sf_dir)
    for _, stage_fn in PIPELINE_STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir)).frame
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets a subfolder per shard")
    arguments = parser.parse_args()
    shards = run(build_session(), arguments.data_dir).sortWithinPartitions(
        "shard", "slot"
    )
    shards.write.partitionBy("shard").parquet(arguments.output)
