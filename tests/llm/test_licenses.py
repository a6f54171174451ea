import random
import re

import pytest

from curbline.llm.license_templates import TEMPLATES, Template
from curbline.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_all_matches(text, templates, threshold):
    """Yield matches by comparing every block with every template, without candidate filtering."""
    words = tokenize(text)
    for template_index, template in enumerate(templates):
        template_words = set(tokenize(template.text))
        stride = 1
        while stride < len(tokenize(template.text)):
            stride *= 2
        for start in range(0, len(words), stride):
            containment = len(
                template_words & set(words[start : start + 2 * stride])
            ) / len(template_words)
            if containment >= threshold:
                yield template_index, start, containment


def brute_force_license_scan(doc_id, text):
    words = tokenize(text)
    matches = list(find_all_matches(text, TEMPLATES, 0.85))
    phrases = [(tokenize(t.text), t.label) for t in TEMPLATES if t.base]
    exact_matches = [
        (position, label)
        for phrase, label in phrases
        for position in range(len(words))
        if words[position : position + len(phrase)] == phrase
    ]
    positions = [position for position, _ in exact_matches]
    return (
        *(
            doc_id,
            len(words),
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        ),
        ",".join(sorted({label for _, label in exact_matches})),
        ",".join(sorted({TEMPLATES[index].label for index, _, _ in matches})),
        max((containment for *_, containment in matches), default=0.0),
    )


def test_edge_cases_and_notices_match_brute_force(spark, any_task_size):
    notices = [
        "cc by nc",
        "CC-BY-NC cc_by_nc\nUNDER the MIT License",
        "Licensed under the Apache License, Version 2.0. " * 40,
        "apache license version 20, cc by ncé, éunder the mit license, cc by nc",
        "License: the MIT, under which it comes. All rights reserved.",
        "Redistribution and use in source or binary form, with or without modification, are "
        "permitted provided that the following conditions are met",
        f"{generate_text('long', 80_000)} under the mit license",
        *(
            f"{generate_text(n, n)} under the mit license {generate_text(n, 3)} cc by nc"
            for n in range(10)
        ),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(notices),
        (0, notices[0]),
        (None, notices[1]),
    ]
    actual = sort_rows(scan_licenses(corpus(spark, rows)).collect())
    assert actual == sort_rows(brute_force_license_scan(*row) for row in rows)
    assert {("", "all-rights-reserved,mit"), ("", "bsd")} <= {
        row[5:7] for row in actual
    }


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_do_not_drop_or_duplicate_matches(spark, threshold):
    rng = random.Random(1)

    def random_text(size):
        return " ".join(f"w{int(rng.expovariate(0.12))}" for _ in range(size))

    templates = [
        Template(str(size), random_text(size)) for size in (1, 2, 3, 5, 5, 8, 9, 14, 20)
    ]
    rows = [(n, random_text(rng.randrange(150))) for n in range(40)]
    matches_df = find_matching_blocks(corpus(spark, rows), templates, threshold)
    expected = [
        (n, *match)
        for n, doc in rows
        for match in find_all_matches(doc, templates, threshold)
    ]
    actual = matches_df.select("doc_id", "template", "start", "containment").collect()
    assert expected and sort_rows(actual) == sort_rows(expected)


def test_empty_input(spark):
    assert scan_licenses(corpus(spark, [])).collect() == []


def test_extra_columns(spark):
    docs = with_conflicting_columns(corpus(spark, [(1, "cc by nc")])).selectExpr(
        "*", "1 AS row"
    )
    assert sort_rows(scan_licenses(docs).collect()) == [
        brute_force_license_scan(1, "cc by nc")
    ]
