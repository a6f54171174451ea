import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm.stages import staged, sum_over_partitions
from curbline.llm.texts import Texts, Vocabulary, rolling_hashes
from curbline.session import session_settings
from curbline.sources.files import Location

TEXTS = st.lists(
    st.none() | st.text("ab \t\x00é😀", max_size=60), min_size=2, max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = Texts.of(pa.array(texts, "string")[1:]).words()
    expected = [(text or "").encode().split() for text in texts[1:]]
    assert actual.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), actual.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 9))
def test_rolling_hashes_match_polynomial_hash_of_each_window(symbols, width):
    base = 0x9E3779B97F4A7C15
    expected = [
        sum(
            symbol * pow(base, n + 1, 2**64)
            for n, symbol in enumerate(symbols[start : start + width])
        )
        for start in range(len(symbols) - width + 1)
    ]
    actual = rolling_hashes(np.array(symbols, np.uint64), width, base)
    assert actual.tolist() == [value % 2**64 for value in expected]


@settings(deadline=None)
@given(*[st.sets(st.integers(0, 40) | st.integers(0, 2**64 - 2))] * 2)
def test_vocabulary_assigns_ids_to_known_words_only(known_hashes, other_hashes):
    vocabulary = Vocabulary.of(np.array(list(known_hashes), np.uint64))
    query_hashes = [*known_hashes, *other_hashes]
    expected_ids = {
        word_hash: word_id for word_id, word_hash in enumerate(sorted(known_hashes), 1)
    }
    actual = vocabulary.numbers(np.array(query_hashes, np.uint64))
    assert actual.tolist() == [
        expected_ids.get(word_hash, 0) for word_hash in query_hashes
    ]


def test_sums_arrays_in_two_stages_on_large_cluster(spark):
    def count_ids(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 9000, minlength=9000)
            for batch in batches
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        total = sum_over_partitions(
            spark.range(27_000, numPartitions=7), count_ids, (3, 3000)
        )
    assert (total == 3).all()


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(5)) as staged_df:
        files = staged_df.inputFiles()
        assert staged_df.count() == 5
    assert not any(Location(spark, file).exists() for file in files)
