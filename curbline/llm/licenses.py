"""Licence notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Words
are mapped to token IDs in ascending order of corpus frequency. Under that ordering, a match must
contain one of the template's first few tokens (prefix filter), have enough tokens overall (length
filter), and have enough tokens remaining after the first shared one (positional filter). The
filters produce no false negatives (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008).

A template's *stride* is its length rounded up to a power of two. Its blocks start every stride and
are two strides long, so any span of the template's length is fully contained in a block.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.runs import enumerate_runs, counts_to_offsets
from curbline.llm.license_templates import TEMPLATES, Template
from curbline.llm.stages import broadcast_or_shuffle_join, stage, sum_over_partitions
from curbline.llm.texts import (
    Texts,
    Vocabulary,
    Words,
    letter_or_digit,
    list_column,
    struct_column,
)

_BLOCKS_SCHEMA = (
    "n_words long, blocks array<struct<start: long, stride: long, tokens: array<int>>>"
)
_PREFIX_INDEX_SCHEMA = """
    stride long, token int, template_position int, needed int, template_set array<int>,
    template int, label string, phrase array<int>"""


def find_matching_blocks(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.85
) -> DataFrame:
    """Return every block that contains at least `threshold` of a template's distinct words.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. The output
    columns are `doc_id`, the `template` index and `label`, the block's zero-based word offset
    (`start`), the `containment` score, and the word offsets within the block's first stride at
    which a base phrase starts (`places`).
    """
    return _match_templates(docs, templates, threshold)[1].drop("row")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.85
) -> DataFrame:
    """Summarise the `find_matching_blocks` results for every input row.

    Columns:
        doc_id, n_words: The row's ID and the word count of its full text.
        n_base, first_word, last_word: The number of exact base phrase matches, and their minimum
            and maximum start offsets; 0 and null if there are none.
        base_labels, labels: The labels of the matched base phrases and of all matching templates.
            Both are deduplicated, sorted and comma-separated. A notice that contains another gets
            both labels.
        score: The highest containment score of any match, or 0.

    Rows are scanned independently, so null or duplicate IDs do not affect the result. See
    `curbline.llm` for other edge cases.
    """
    scanned, matches = _match_templates(docs, templates, threshold)

    def concat_distinct(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    summary = matches.groupBy("row").agg(
        F.sum(F.size("places")).alias("n_base"),
        F.min(F.array_min("places")).alias("first_word"),
        F.max(F.array_max("places")).alias("last_word"),
        concat_distinct(F.when(F.size("places") > 0, F.col("label"))).alias(
            "base_labels"
        ),
        concat_distinct(F.col("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    report = broadcast_or_shuffle_join(
        scanned.drop("blocks"), stage(summary), ["row"], "left"
    ).drop("row")
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _match_templates(
    docs: DataFrame, templates: Sequence[Template], threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents, keyed by a unique `row` ID, and their template matches."""
    template_words = _tokenize(
        Texts.of(pa.array([template.text for template in templates], "string"))
    )
    if not templates or not template_words.counts.all() or not 0 < threshold <= 1:
        raise ValueError(
            "it takes templates with words, and a threshold above 0 and up to 1"
        )
    # Only template words can contribute to an overlap, so only they need a frequency rank.
    vocabulary = Vocabulary.of(template_words.hashes())
    count_words = partial(_word_frequencies, vocabulary)
    frequencies = sum_over_partitions(
        docs.select("text"), count_words, (len(vocabulary),)
    )
    word_to_token = np.zeros(len(vocabulary), np.int32)
    word_to_token[1 + np.argsort(frequencies[1:], kind="stable")] = np.arange(
        1, len(vocabulary)
    )

    sequences = np.split(
        word_to_token[vocabulary.numbers(template_words.hashes())],
        template_words.offsets[1:-1],
    )
    index = list(_build_prefix_index(templates, sequences, threshold))
    prefix_masks = {stride: np.zeros(len(vocabulary), bool) for stride, *_ in index}
    for stride, token, *_ in index:
        prefix_masks[stride][token] = True

    def extract_blocks(column: pa.Array) -> pa.Array:
        chunks = Texts.of(column).portions()
        return pa.concat_arrays(
            [
                _extract_candidate_blocks(t, vocabulary, word_to_token, prefix_masks)
                for _, t in chunks
            ]
        )

    blocks = docs.select(
        "doc_id", F.arrow_udf(extract_blocks, _BLOCKS_SCHEMA)("text").alias("cut")
    )
    # Row IDs only need to be unique, and they are stable once the table is materialised.
    scanned = stage(
        blocks.select(F.monotonically_increasing_id().alias("row"), "doc_id", "cut.*")
    )
    return scanned.frame, _join(
        scanned.frame, docs.sparkSession.createDataFrame(index, _PREFIX_INDEX_SCHEMA)
    )


def _build_prefix_index(
    templates: Sequence[Template], sequences: Sequence[np.ndarray], threshold: float
) -> Iterator[tuple]:
    """Yield a `_PREFIX_INDEX_SCHEMA` row for each token in each template's prefix."""
    for template_id, (template, sequence) in enumerate(
        zip(templates, sequences, strict=True)
    ):
        token_set = np.unique(sequence).tolist()
        stride = 1 << (len(sequence) - 1).bit_length()
        min_overlap = math.ceil(round(threshold * len(token_set), 9))
        phrase = sequence.tolist() if template.base else None
        for position, token in enumerate(token_set[: len(token_set) - min_overlap + 1]):
            yield stride, token, position, min_overlap, token_set, template_id, template.label, phrase


def _join(scanned: DataFrame, index: DataFrame) -> DataFrame:
    blocks = scanned.select("row", "doc_id", F.inline("blocks")).withColumn(
        "block_set", F.sort_array(F.array_distinct(F.array_remove("tokens", 0)))
    )
    tokens = blocks.select("*", F.posexplode("block_set").alias("position", "token"))
    candidate_pairs = tokens.join(F.broadcast(index), ["stride", "token"])
    length_filter = "size(block_set) >= needed"
    positional_filter = """
        least(size(block_set) - position, size(template_set) - template_position) >= needed"""
    exact_match_offsets = """
        filter(sequence(start, start + stride - 1),
               at -> slice(tokens, int(at - start) + 1, array_size(phrase)) = phrase)"""
    return (
        candidate_pairs.where(length_filter)
        .where(positional_filter)
        .withColumn("common", F.array_intersect("block_set", "template_set"))
        # A pair can join on several tokens; deduplicate by keeping only the first shared token.
        .where("size(common) >= needed AND token = array_min(common)")
        .selectExpr(
            "row",
            "doc_id",
            "template",
            "label",
            "start",
            "size(common) / size(template_set) AS containment",
            f"{exact_match_offsets} AS places",
        )
    )


def _tokenize(texts: Texts) -> Words:
    return texts.ascii_lower().words(letter_or_digit)


def _word_frequencies(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    frequencies = np.zeros(len(vocabulary))
    for batch in batches:
        for _, texts in Texts.of(batch["text"]).portions():
            word_ids = vocabulary.numbers(_tokenize(texts).hashes())
            frequencies += np.bincount(word_ids, minlength=len(vocabulary))
    return frequencies


def _extract_candidate_blocks(
    texts: Texts,
    vocabulary: Vocabulary,
    word_to_token: np.ndarray,
    prefix_masks: dict[int, np.ndarray],
) -> pa.StructArray:
    """Return each text's word count and the blocks that contain a prefix token for their stride."""
    words = _tokenize(texts)
    tokens = word_to_token[vocabulary.numbers(words.hashes())]
    candidates = []
    for stride, in_prefix in prefix_masks.items():
        hits = np.flatnonzero(in_prefix[tokens])
        row = np.searchsorted(words.offsets, hits, "right") - 1
        aligned_start = (hits - words.offsets[row]) // stride * stride
        for start in (aligned_start, (aligned_start - stride).clip(0)):
            candidates.append(np.column_stack([row, start, np.full(len(row), stride)]))
    row, start, stride = np.unique(np.concatenate(candidates), axis=0).T.copy()

    sizes = np.minimum(2 * stride, words.counts[row] - start)
    block_idx, position = enumerate_runs(sizes)
    block_tokens = list_column(
        counts_to_offsets(sizes),
        tokens[(words.offsets[row] + start)[block_idx] + position],
    )
    blocks = struct_column(start=start, stride=stride, tokens=block_tokens)
    offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    return struct_column(n_words=words.counts, blocks=list_column(offsets, blocks))
