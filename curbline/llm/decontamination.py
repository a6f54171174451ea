"""Detect documents that leak benchmark items, either verbatim or paraphrased.

Candidates are retrieved by cosine similarity between corpus and benchmark passages in a latent
semantic space (`latent`). Each candidate's context is then verified by its longest common
subsequence (LCS) with the item and by whether it contains the item's answer. Case and ASCII
punctuation are ignored.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbline.llm.corpus import KEY_COLUMNS, Corpus
from curbline.llm.latent import PASSAGE_WORDS, LatentSpace, Passages, Tiles
from curbline.llm.stages import stage, staged
from curbline.llm.texts import Texts, Vocabulary, Words, letter_or_digit

_LEAK_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "variant": pa.int64(),
        "item_id": pa.int64(),
        "kind": pa.string(),
        "coverage": pa.float64(),
    }
)
_SECTION_WORDS = 256
_COSINE_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Search parameters and classification thresholds for leak detection.

    *Coverage* is the fraction of an item's words in its longest common subsequence with a candidate
    passage's context. Items longer than 256 words are evaluated in sections of that length.

    Attributes:
        rank: Number of dimensions in the latent space.
        least_cosine: Minimum cosine similarity to an item's passage for a corpus passage to be a
            candidate. Candidates are retrieved in the latent space and confirmed in the full space.
        copy_coverage: Minimum coverage for a `copy`.
        excerpt_words: Minimum number of consecutive words from the item for an `excerpt`.
        paraphrase_coverage: Minimum coverage for a `paraphrase`. The answer checks must also pass.
        content_share, answer_share: Thresholds for the answer checks: the IDF-weighted fraction of
            the item's words, and of its answer if any, that the text must contain in any order.
        least_words: Minimum number of words in common for a match, so shorter items never match.
        block_bytes: Larger benchmarks are searched sequentially in blocks of about this size,
            which limits the size of the model sent to each task.
    """

    rank: int = 128
    least_cosine: float = 0.2
    copy_coverage: float = 0.8
    excerpt_words: int = 13
    paraphrase_coverage: float = 0.5
    content_share: float = 0.5
    answer_share: float = 0.8
    least_words: int = 6
    block_bytes: int = 1 << 20


DEFAULT_LEAK_CONFIG = LeakDetectionConfig()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = DEFAULT_LEAK_CONFIG,
) -> DataFrame:
    """Annotate every input row with the benchmark items it leaks.

    The benchmark has an integer `item_id`, a `text` and optionally an `answer`.

    Columns:
        contaminated: Whether the document leaks any item.
        leaks: Sorted array with the `item_id`, leak `kind` and `coverage` of each leaked item.

    Null or blank texts and items never match. A null `item_id` is reported as null, and duplicate
    items are reported once. With an empty benchmark, no row is contaminated. Duplicate rows get
    the same result. See `curbline.llm` for other edge cases.
    """
    corpus = Corpus.of(docs)
    leak = F.struct("item_id", "kind", "coverage")
    sorted_leaks = F.sort_array(F.collect_set(leak)).alias("leaks")
    leaks_by_doc = stage(
        _search_corpus(corpus, benchmark, config)
        .groupBy(*KEY_COLUMNS)
        .agg(sorted_leaks)
    )
    empty_leaks = F.array().cast(leaks_by_doc.frame.schema["leaks"].dataType)

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "leaks": F.coalesce(result.leaks, empty_leaks),
        }

    return corpus.annotate(leaks_by_doc, build_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = DEFAULT_LEAK_CONFIG,
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated and return the rest unchanged."""
    corpus = Corpus.of(docs)
    return corpus.without(
        stage(_search_corpus(corpus, benchmark, config).select(*KEY_COLUMNS).distinct())
    )


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    question: np.ndarray
    answer: np.ndarray


class _Section(NamedTuple):
    """The terms of an `item`, or of a slice of a long item, with weights for the answer checks."""

    item: int
    terms: Sequence[int]
    content: dict[int, float]
    answer: dict[int, float]


@dataclass(frozen=True)
class _SearchIndex:
    """Index of a block of items. `queries` holds their passages; `owners` maps each to a section."""

    rules: LeakDetectionConfig
    space: LatentSpace
    item_ids: list[int | None]
    sections: list[_Section]
    owners: np.ndarray
    queries: Passages

    @classmethod
    def of(
        cls,
        config: LeakDetectionConfig,
        space: LatentSpace,
        items: list[_BenchmarkItem],
        tiles: Tiles,
    ) -> Self:
        def compute_weights(terms: Sequence[int]) -> dict[int, float]:
            return {term: 1 + float(space.idf[term]) for term in terms}

        # Deduplicate sections and passages, which can occur many times in a repetitive item.
        section_indices = {}
        unique_passages = {}
        stride = _SECTION_WORDS // 2
        passages = space.embed(tiles)
        for row, (item_idx, start) in enumerate(
            zip(passages.text, passages.start, strict=True)
        ):
            terms = items[item_idx].question[
                : start // stride * stride + _SECTION_WORDS
            ][-_SECTION_WORDS:]
            section_idx = section_indices.setdefault(
                (int(item_idx), tuple(terms.tolist())), len(section_indices)
            )
            unique_passages[section_idx, passages.terms[row].tobytes()] = (
                section_idx,
                row,
            )
        query_sections, rows = np.array(list(unique_passages.values())).T
        queries = Passages(*(field[rows] for field in passages))
        # Projection is lossy. Divide by the retained squared norm so that an exact copy scores 1.
        squared_norms = (
            np.square(queries.coordinates).sum(axis=1, keepdims=True).clip(1e-12)
        )
        queries = queries._replace(coordinates=queries.coordinates / squared_norms)

        answer_weights = [compute_weights(item.answer.tolist()) for item in items]
        sections = [
            _Section(i, terms, compute_weights(terms), answer_weights[i])
            for i, terms in section_indices
        ]
        return cls(
            config,
            space,
            [item.item_id for item in items],
            sections,
            query_sections,
            queries,
        )


def _search_corpus(
    corpus: Corpus, benchmark: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    has_answers = "answer" in map(str.lower, benchmark.columns)
    answer = F.col("answer").cast("string") if has_answers else F.lit("")
    items_df = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
        F.make_valid_utf8(answer).alias("answer"),
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))).first()[
            0
        ]
        or 0
    )
    num_blocks = math.ceil(total_bytes / config.block_bytes)

    leak_dfs = [benchmark.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())]
    texts_df = corpus.select(F.make_valid_utf8("text").alias("text"))
    for block in range(num_blocks):
        block_items = items_df.where(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block
        ).toArrow()
        questions, answers = (
            _tokenize(block_items[name].combine_chunks()) for name in ("text", "answer")
        )
        if questions.counts.max(initial=0) >= max(config.least_words, 1):
            item_ids = block_items["item_id"].to_pylist()
            leak_dfs.append(
                _search_block(texts_df, item_ids, questions, answers, config)
            )
    return reduce(DataFrame.unionByName, leak_dfs)


def _search_block(
    texts_df: DataFrame,
    item_ids: list[int | None],
    questions: Words,
    answers: Words,
    config: LeakDetectionConfig,
) -> DataFrame:
    vocabulary = Vocabulary.of(np.append(questions.hashes(), answers.hashes()))

    def encode(column: pa.Array) -> pa.Array:
        chunks = (_tokenize(column[rows]) for rows, _ in Texts.of(column).portions())
        return pa.concat_arrays(
            [_encode_tiles(vocabulary, words).packed() for words in chunks]
        )

    def to_term_ids(words: Words) -> list[np.ndarray]:
        return np.split(vocabulary.numbers(words.hashes()), words.offsets[1:-1])

    items = list(
        map(_BenchmarkItem, item_ids, to_term_ids(questions), to_term_ids(answers))
    )
    query_tiles = _encode_tiles(vocabulary, questions)
    doc_tiles = F.arrow_udf(encode, "binary")("text")
    with staged(texts_df.select(*KEY_COLUMNS, doc_tiles.alias("tiles"))) as encoded_df:
        space = LatentSpace.fit(encoded_df, query_tiles, len(vocabulary), config.rank)
        search = _SearchIndex.of(config, space, items, query_tiles)
        return stage(
            encoded_df.mapInArrow(
                partial(_find_leaks_in_partition, search),
                from_arrow_schema(_LEAK_SCHEMA),
            )
        ).frame


def _tokenize(column: pa.Array) -> Words:
    return Texts.of(pc.utf8_lower(column)).words(letter_or_digit)


def _encode_tiles(vocabulary: Vocabulary, words: Words) -> Tiles:
    return Tiles.of(vocabulary.numbers(words.hashes()), words.counts)


def _find_leaks_in_partition(
    search: _SearchIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the highest-coverage verified leak for each (document, item) pair."""
    for batch in batches:
        keys, best_leaks = batch.select(KEY_COLUMNS).to_pylist(), {}
        for rows, packed in Texts.of(batch["tiles"]).portions():
            for text_idx, section, context in _iter_candidate_contexts(
                search, Tiles.unpacked(packed)
            ):
                if leak := _verify_leak(search.rules, section, context):
                    pair = rows.start + text_idx, section.item
                    best_leaks[pair] = max(leak, best_leaks.get(pair, leak))
        leaks = [
            keys[row]
            | {"item_id": search.item_ids[item_idx], "kind": kind, "coverage": coverage}
            for (row, item_idx), (coverage, kind) in best_leaks.items()
        ]
        yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)


def _iter_candidate_contexts(
    search: _SearchIndex, tiles: Tiles
) -> Iterator[tuple[int, _Section, list[int]]]:
    """Yield (text index, section, context terms) for each candidate, skipping duplicates."""
    seen = set()
    for text_idx, start, section_idx in _iter_candidates(search, tiles):
        section = search.sections[section_idx]
        margin = len(section.terms) + len(section.answer)
        context = tiles.text(text_idx)[
            max(start - margin, 0) : start + PASSAGE_WORDS + margin
        ]
        if (dedup_key := (text_idx, section_idx, hash(context.tobytes()))) not in seen:
            seen.add(dedup_key)
            yield text_idx, section, context.tolist()


def _iter_candidates(
    search: _SearchIndex, tiles: Tiles
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, word offset, section index) for each passage similar to a section."""
    passages = search.space.embed(tiles)
    queries = search.queries
    min_cosine = search.rules.least_cosine
    batch_size = max(_COSINE_BATCH_SIZE // len(search.owners), 1)
    for batch_start in range(0, len(passages.text), batch_size):
        cosines = (
            passages.coordinates[batch_start : batch_start + batch_size]
            @ queries.coordinates.T
        )
        pair_indices = np.flatnonzero(cosines >= min_cosine) + batch_start * len(
            search.owners
        )
        for pair_batch in np.array_split(
            pair_indices, len(pair_indices) // _CANDIDATE_BATCH_SIZE + 1
        ):
            passage_idx, query_idx = np.divmod(pair_batch, len(search.owners))
            is_confirmed = (
                search.space.exact_cosines(passages, passage_idx, queries, query_idx)
                >= min_cosine
            )
            candidates = np.column_stack(
                [
                    passages.text[passage_idx],
                    passages.start[passage_idx],
                    search.owners[query_idx],
                ]
            )
            yield from candidates[is_confirmed].tolist()


def _verify_leak(
    config: LeakDetectionConfig, section: _Section, context: list[int]
) -> tuple[float, str] | None:
    """Return the coverage and leak kind if `context` leaks `section`, otherwise None."""
    match_length = lcs_length(section.terms, context)
    if match_length < max(config.least_words, 1):
        return None
    coverage = match_length / len(section.terms)
    context_terms = set(context)

    def has_min_overlap(weights: dict[int, float], threshold: float) -> bool:
        return sum(
            weights[term] for term in context_terms & weights.keys()
        ) >= threshold * sum(weights.values())

    def get_ngrams(terms: Sequence[int]) -> set[tuple]:
        return set(zip(*(terms[n:] for n in range(config.excerpt_words)), strict=False))

    if coverage >= config.copy_coverage:
        return coverage, "copy"
    if match_length >= config.excerpt_words and get_ngrams(section.terms) & get_ngrams(
        context
    ):
        return coverage, "excerpt"
    matches_question = coverage >= config.paraphrase_coverage and has_min_overlap(
        section.content, config.content_share
    )
    if matches_question and has_min_overlap(section.answer, config.answer_share):
        return coverage, "paraphrase"
    return None


def lcs_length(a: Sequence[int], b: Sequence[int]) -> int:
    """Compute the bit-parallel LCS length, one bit per element of `a` (Allison and Dix, 1986)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(a):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(a)) - 1
    for term in filter(position_masks.__contains__, b):
        matched = unmatched & position_masks[term]
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(a) - unmatched.bit_count()
