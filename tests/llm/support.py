"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

SYLLABLES = {
    "north": "th er an in on st re he ing sh ou ly".split(),
    "south": "ci ón ue ña rr ez do ga os as mi ía".split(),
    "east": "ка ло ми ну ст ор ен ва ти ры жд чё".split(),
}

# Names of the operators' intermediate and output columns, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = """
    id variant _id _ID_ _variant _found _place _salt _ways _key _range count key hash spans start
    size shard slot score fingerprint n_words taken contaminated rejected a.b a`b""".split()


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows that cover edge cases.

    These include nulls, blanks, duplicates, shared passages, periodic text and one long text.
    """
    passage = generate_text("passage", 70)
    original = generate_text("original", 120)
    return [
        (1, original),
        (2, original),
        (3, original.replace(original.split()[60], "edited")),
        (4, f"{generate_text(4, 30)}\n{passage}\t {generate_text(40, 25)}"),
        (-5, f"  {passage} {generate_text(5, 10)} \r\n"),
        (6, None),
        (7, ""),
        (8, " \t\n\x0b\x0c\r"),
        (9, "One"),
        (10, "a " * 300),
        (11, "é" * 500 + " 😀\x00 " + generate_text(11, 50, "east")),
        (12, " ".join([generate_text(12, 45)] * 3)),
        (13, f"{generate_text(13, 60_000)} {passage}"),
        (14, original.upper()),
        (2**40, "ab" * 99 + " " + passage[:150]),
        (None, f"{generate_text('no id', 40)} {passage}"),
    ]


def corpus(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return frame(spark, schema, rows).repartition(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = (F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return docs_df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("unorderable")
    )


def assert_extra_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that each conflicting column appears once and only those in `overwritten` changed."""
    table = result_df.toArrow()
    assert table.num_rows and len(set(table.column_names)) == table.num_columns
    for name in CONFLICTING_COLUMN_NAMES:
        assert (set(table[name].cast("string").to_pylist()) == {"mine"}) != (
            name in overwritten
        )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
