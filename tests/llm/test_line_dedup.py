"""Tests for line deduplication against a brute-force check of every run of consecutive lines."""

import random

import pytest

from cityledger.llm import jobs
from cityledger.llm.line_dedup import iter_fingerprints, remove_repeated_lines
from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, min_words: int, longest: int = 10**9
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank = [
            (i, line.encode().strip())
            for i, line in enumerate(lines)
            if line.encode().strip()
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(len(non_blank), start + longest) + 1):
                run = tuple(line for _, line in non_blank[start:end])
                if run in seen and (
                    len(run) >= min_lines
                    or sum(len(line.split()) for line in run) >= min_words
                ):
                    removed_indices |= set(
                        range(
                            non_blank[start][0],
                            non_blank[end][0] if end < len(non_blank) else len(lines),
                        )
                    )
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, text and deduped_text, sorted(removed_indices)))
    return results


def test_job_matches_brute_force_on_sample(spark):
    expected_rows = brute_force_line_dedup(
        sample_rows("documents", "doc_id", "text"), 3, 50, longest=4
    )
    assert (
        20
        < sum(bool(removed_indices) for *_, removed_indices in expected_rows)
        < len(expected_rows) / 2
    )
    assert_same_rows(
        jobs.deduplicated_lines(spark, sample_folder()).drop("n_removed_lines"),
        expected_rows,
    )


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 6), (5, 9)])
def test_removes_exactly_the_duplicate_runs(any_spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c d",
        "e f g",
        "h i j k l m",
        "n o p q r s t u v w",
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    deduped_df = remove_repeated_lines(
        make_dataframe(any_spark, rows), min_lines, min_words
    )
    assert_same_rows(deduped_df, brute_force_line_dedup(rows, min_lines, min_words))


def test_fingerprint_count_matches_expected_density():
    text = "\n".join(f"line {i}" for i in range(3000)).encode()
    assert len(list(iter_fingerprints(text, 7, 50))) == pytest.approx(
        3000 * 2 / (7 + 1), rel=0.1
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(40_000))
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"new\n{long_text}"),
        (3, long_text),
        (None, long_text),
        (4, None),
    ]
    docs_df = with_clashing_columns(make_dataframe(spark, rows))
    deduped_df = remove_repeated_lines(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_lines"]
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, long_text), (2, "new"), (3, ""), (None, long_text), (4, None)],
    )
    assert table_to_rows(remove_repeated_lines(docs_df.limit(0))) == []
