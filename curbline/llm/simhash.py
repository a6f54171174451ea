"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) indexed in BK-trees.

When split into `radius + 2` blocks of bits, two fingerprints within the Hamming radius match in at
least two blocks (Manku, Jain and Das Sarma, 2007). Each pair of blocks therefore forms a blocking
key, and a fingerprint only has to probe the trees for its own keys. Fingerprints are deduplicated
first, and keys with a single fingerprint are not indexed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline import tuning
from curbline.llm.bk_tree import Forest
from curbline.llm.corpus import KEY_COLUMNS, Corpus
from curbline.llm.stages import broadcast_or_shuffle_join, stage
from curbline.llm.texts import Texts
from curbline.operators.graphs import connected_components
from curbline.scratch import Measured

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# A node in a hot key's tree costs about as much as this many ordinary rows.
_ROWS_PER_NODE = 100
_SHARD_SCHEMA = "shard long, part long, parts long, " + ", ".join(
    f"{name} array<long>" for name in Forest._fields
)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a bigint.

    A bit is set if it is set in the XXH64 (seed 42) of over half the shingles, counting duplicates.
    Shingles are consecutive words joined by one space, with only A to Z lowercased. A text with
    fewer than `shingle_words` words is one shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(column: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(doc, shingle_words) for doc in Texts.of(column)],
            "int64",
        )

    return F.arrow_udf(compute_fingerprints, "long")(text)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every input row.

    Fingerprints are connected if their Hamming distance is at most `radius`. The component id is
    the smallest `doc_id` in the connected component, and is null only if all its ids are null.
    Texts without words are matched like any others. See `curbline.llm` for other edge cases.
    """
    return _assign_representatives(Corpus.of(docs), shingle_words, radius).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, even if rows repeat."""
    corpus = Corpus.of(docs)
    grouped_df = _assign_representatives(corpus, shingle_words, radius)
    duplicates_df = grouped_df.where(
        "id != leader.id OR variant != leader.variant"
    ).select(*KEY_COLUMNS)
    return corpus.distinct().without(stage(duplicates_df))


def find_spanning_edges(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return `fingerprint` edges `a`, `b` with the same connected components as all matches."""
    if not 0 <= radius <= 62:
        raise ValueError("the radius is a number of bits from 0 to 62")
    shards = _build_shards(fingerprints_df.select("fingerprint").distinct(), radius)
    # A hot key has several trees. Matches are symmetric, so compare each pair of trees only once.
    probes_df = shards.frame.repartition("shard", "part").select(
        "shard",
        F.explode(F.sequence("part", F.col("parts") - 1)).alias("part"),
        F.col("keys").alias("probe_keys"),
        F.col("values").alias("probes"),
    )
    joined_df = broadcast_or_shuffle_join(probes_df, shards, ["shard", "part"])
    return joined_df.mapInArrow(partial(_search_shards, radius), "a long, b long")


def _assign_representatives(
    corpus: Corpus, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's key, `doc_id`, `fingerprint` and `leader` (its component's first row)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = stage(corpus.select("doc_id", fingerprint)).frame
    roots = stage(
        connected_components(find_spanning_edges(fingerprints_df, radius)).toDF(
            "fingerprint", "root"
        )
    )
    labeled_df = broadcast_or_shuffle_join(
        fingerprints_df, roots, ["fingerprint"], "left", spread_by=KEY_COLUMNS
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    row_key = F.struct(*KEY_COLUMNS, "doc_id")
    components_df = labeled_df.groupBy("root").agg(
        F.min(row_key).alias("leader"), F.count("*").alias("n")
    )
    representatives = stage(components_df.where("n > 1").drop("n"))
    joined_df = broadcast_or_shuffle_join(
        labeled_df, representatives, ["root"], "left", spread_by=KEY_COLUMNS
    )
    return joined_df.withColumn("leader", F.coalesce("leader", row_key))


def _build_shards(distinct_df: DataFrame, radius: int) -> Measured:
    """Build one bounded-size row per shard, holding many keys' trees or one part of a hot key."""
    spark = distinct_df.sparkSession
    nodes_per_shard = max(tuning.task_rows(spark) // _ROWS_PER_NODE, 8)
    blocks = [
        sum(1 << bit for bit in range(start, 64, radius + 2))
        for start in range(radius + 2)
    ]
    masks = (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    keys = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    keyed_df = distinct_df.withColumn("key", F.explode(F.array(*keys)))
    shared_keys = stage(
        keyed_df.groupBy("key").count().where("count > 1"), members=F.sum("count")
    )

    num_shards = max(
        (shared_keys.totals["members"] or 0) // nodes_per_shard,
        tuning.get_max_splits(spark),
    )
    num_parts = F.ceil(F.col("count") / nodes_per_shard)
    members_df = broadcast_or_shuffle_join(
        keyed_df, shared_keys, ["key"], spread_by=["fingerprint"]
    ).withColumns(
        {
            "shard": F.when(num_parts == 1, F.pmod("key", F.lit(num_shards))).otherwise(
                F.col("key")
            ),
            "part": F.pmod(F.xxhash64("fingerprint"), num_parts),
            "parts": num_parts,
        }
    )
    return stage(
        members_df.groupBy("shard", "part").applyInArrow(_build_forest, _SHARD_SCHEMA)
    )


def _build_forest(members: pa.Table) -> pa.Table:
    forest = Forest.of(members["key"].to_numpy(), members["fingerprint"].to_numpy())
    arrays = {
        name: pa.array([a], pa.list_(pa.int64()))
        for name, a in forest._asdict().items()
    }
    metadata = {
        name: [members[name].to_numpy().max()] for name in ("shard", "part", "parts")
    }
    return pa.table(metadata | arrays)


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Probe each shard, emitting at most one edge per fingerprint rather than per matching pair."""
    for batch in batches:
        for row in range(batch.num_rows):
            names = ("probe_keys", "probes", *Forest._fields)
            keys, probes, *arrays = (
                batch[name][row].values.to_numpy() for name in names
            )
            forest = Forest(*arrays)
            values, vertex_ids = np.unique(
                np.append(probes, forest.values), return_inverse=True
            )
            roots = np.arange(len(values))
            for probe, node in forest.within(radius, keys, probes):
                roots = _union_sets(
                    roots, vertex_ids[probe], vertex_ids[len(probes) + node]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {"a": values[non_roots], "b": values[roots[non_roots]]}
            )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each `a`, `b` pair (union-find) and return every element's root."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        num_shingles = num_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
