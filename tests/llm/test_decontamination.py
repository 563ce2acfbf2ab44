"""Tests for benchmark overlap detection against a brute-force comparison of all windows.

The benchmark items and their perturbed copies are synthetic.
"""

import random
from itertools import combinations

import pytest

from likeminded.llm import decontamination
from likeminded.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    clean_doc_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import table


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id BIGINT, text STRING")


def replace_words(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def naive_overlap(text, items):
    words, covered_positions = text.split(), set()
    for item_words in (item_text.split() for _, item_text in items):
        for start in range(len(words) - 12):
            for item_start in range(len(item_words) - 12):
                if (
                    sum(
                        a != b
                        for a, b in zip(
                            words[start : start + 13], item_words[item_start:]
                        )
                    )
                    <= 2
                ):
                    covered_positions.update(range(start, start + 13))
    return len(covered_positions)


def test_matches_up_to_two_substitutions_but_not_three(spark):
    item_text = generate_text(13, 0)
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    texts = [
        f"{generate_text(i % 4, 1)} {replace_words(item_text, positions)}"
        for i, positions in enumerate(substitutions)
    ]
    docs_df = make_docs_df(spark, list(enumerate(texts)))
    actual = collect_sorted_rows(
        find_contamination(docs_df, make_benchmark_df(spark, [(5, item_text)]))
    )
    assert actual == [
        (i, True, 13, [5]) if len(positions) < 3 else (i, False, 0, [])
        for i, positions in enumerate(substitutions)
    ]


@pytest.mark.parametrize("cell_bits", [22, 1])
def test_overlaps_match_reference_even_with_saturated_filter(
    cramped, monkeypatch, cell_bits
):
    monkeypatch.setattr(decontamination, "_MAX_CELL_BITS", cell_bits)
    rng = random.Random(0)
    items = [
        (i, generate_text(rng.randrange(13, 40), i, vocabulary=4)) for i in range(5)
    ]
    rows = []
    for i in range(150):
        leaked_text = replace_words(
            rng.choice(items)[1], rng.sample(range(40), rng.randrange(14))
        )
        rows.append(
            (
                i,
                (
                    f"{generate_text(i % 9, 100 + i, vocabulary=4)} {leaked_text}"
                    if i % 3
                    else items[0][1]
                ),
            )
        )
    actual = collect_sorted_rows(
        find_contamination(
            make_docs_df(cramped, rows), make_benchmark_df(cramped, items)
        )
    )
    assert [row[2] for row in actual] == [
        naive_overlap(text, items) for _, text in rows
    ]


def test_overlaps_match_reference_for_templated_items(spark):
    rng = random.Random(1)
    phrase = generate_text(7, 0)

    def make_templated_text(seed):
        return f"{generate_text(4, 2 * seed + 1, vocabulary=6)} {phrase} {generate_text(4, 2 * seed + 2, vocabulary=6)}"

    items = [(i, make_templated_text(i)) for i in range(300)]
    short_item = f"in short {phrase}"
    rows = [
        (i, replace_words(make_templated_text(3 * i), rng.sample(range(15), i % 5)))
        for i in range(150)
    ]
    docs_df = make_docs_df(
        spark, [*rows, (150, f"so {short_item}"), (151, replace_words(short_item, [0]))]
    )
    *actual, verbatim_row, perturbed_row = collect_sorted_rows(
        find_contamination(
            docs_df, make_benchmark_df(spark, [*items, (300, short_item)])
        )
    )
    assert [row[2] for row in actual] == [
        naive_overlap(text, items) for _, text in rows
    ]
    assert (verbatim_row, perturbed_row) == ((150, True, 9, [300]), (151, False, 0, []))


def test_shared_phrase_does_not_cause_join_explosion(spark):
    """Comparing every item with every document would take 36 million comparisons."""
    text_expr = (
        f"replace('a# b# c# {generate_text(7, 0)} d# e# f#', '#', string(id)) AS text"
    )
    benchmark_df = spark.range(6000).selectExpr("id AS item_id", text_expr)
    docs_df = spark.range(5998, 11_998).selectExpr("id AS doc_id", text_expr)
    contaminated_df = find_contamination(docs_df, benchmark_df).where("contaminated")
    assert collect_sorted_rows(contaminated_df) == [
        (5998, True, 13, [5998]),
        (5999, True, 13, [5999]),
    ]


def test_edge_case_documents_and_items(spark):
    suffix = ", ".join(generate_text(30_000, 3).upper().split()[-13:])
    items = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (4, suffix),
        (4, suffix),
        (None, generate_text(9, 1)),
    ]
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS)
    benchmark_df = make_benchmark_df(spark, items)
    expected = {3: (True, 9, []), 13: (True, 9, []), 14: (True, 13, [4])}
    doc_ids = sorted(doc_id for doc_id, _ in clean_doc_rows(EDGE_CASE_DOCS))
    assert collect_sorted_rows(find_contamination(docs_df, benchmark_df)) == [
        (doc_id, *expected.get(doc_id, (False, 0, []))) for doc_id in doc_ids
    ]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(decontaminated_df)] == [
        doc_id for doc_id in doc_ids if doc_id not in expected
    ]


def test_empty_inputs(spark):
    rows, empty_rows = [(1, generate_text(20, 0))], []
    result_df = find_contamination(
        make_docs_df(spark, rows), make_benchmark_df(spark, empty_rows)
    )
    assert collect_sorted_rows(result_df) == [(1, False, 0, [])]
    assert (
        find_contamination(
            make_docs_df(spark, empty_rows), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )


def test_rejects_masks_that_allow_false_negatives(spark):
    with pytest.raises(ValueError, match="miss"):
        find_contamination(
            make_docs_df(spark, []), make_benchmark_df(spark, []), masks=["111111"]
        )
