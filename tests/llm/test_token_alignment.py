"""Test token alignment against a brute-force overlap check on whole texts encoded by both tokenizer libraries."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cityledger.llm import jobs
from cityledger.llm.token_alignment import TokenAlignment
from cityledger.llm.vocabularies import load_vocabulary
from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)

TOKENIZER_EDGE_CASE_TEXTS = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a mark ▁ of the other tokenizer",
    "  two  spaces   and a last one ",
    "aaaaaaaaaaaaaaaaaaaaaaa ........... ------------------------- 00000000",
    "日本語のテキスト, ελληνικά и кириллица \ufeff\ufffd",
    "it's 12,345.67!\r\n\tdone\n",
]


def files() -> list[str]:
    return [
        jobs.tokenizer_path(name)
        for name in (jobs.TOKENIZER_FILE, jobs.OTHER_TOKENIZER_FILE)
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, list[list[bytes]]]:
    tokenizer = Tokenizer.from_file(files()[0])
    tokenizer.encode_special_tokens = True
    vocabularies = [load_vocabulary(path).token_bytes() for path in files()]
    return tokenizer, SentencePieceProcessor(model_file=files()[1]), vocabularies


def aligned_token_groups(text: str | None) -> list[list[list[tuple]]]:
    """Return each token's (id, start, end), nested by alignment group and then by tokenizer."""
    tokenizer, processor, vocabularies = libraries()
    if not text:
        return []
    token_spans = []
    for ids, token_bytes in zip(
        (tokenizer.encode(f" {text}").ids, processor.encode(text)), vocabularies
    ):
        if b"".join(token_bytes[token_id] for token_id in ids) != f" {text}".encode():
            return []
        offsets = [0, *accumulate(len(token_bytes[token_id]) for token_id in ids)]
        token_spans.append(list(zip(ids, offsets, offsets[1:])))
    shared_boundaries = {end for *_, end in token_spans[0]} & {
        end for *_, end in token_spans[1]
    }
    groups = [[[], []] for _ in shared_boundaries]
    for side, tokens in enumerate(token_spans):
        group_index = 0
        for token in tokens:
            groups[group_index][side].append(token)
            group_index += token[2] in shared_boundaries
    return groups


def links_of(groups: list) -> list[tuple[int, int]]:
    return [
        (a_id, b_id)
        for a_tokens, b_tokens in groups
        for a_id, a_start, a_end in a_tokens
        for b_id, b_start, b_end in b_tokens
        if a_start < b_end and b_start < a_end
    ]


def spelled(groups: list) -> str:
    return ";".join(
        "|".join(",".join(str(token[0]) for token in tokens) for tokens in group)
        for group in groups
    )


def brute_force(rows: list[tuple]) -> tuple[list[tuple], Counter]:
    doc_groups = [aligned_token_groups(text) for _, text in rows]
    doc_links = list(map(links_of, doc_groups))
    counts = Counter(pair for links in doc_links for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    results = []
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_top_links = sum(counts[link] == max_counts[link[0]] for link in links)
        total_count = sum(counts[link] for link in links)
        digest = hashlib.sha256(spelled(groups).encode()).hexdigest() if groups else ""
        results.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                num_top_links,
                total_count,
                digest,
            )
        )
    return results, counts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASE_TEXTS,
        *(random_prose(rng) for _ in range(30)),
        random_prose(rng, 4000),
        "x" * 20_000,
    ]
    return [
        *enumerate(texts),
        (None, "no id"),
        (100, "twice the same"),
        (100, "twice the same"),
    ]


@pytest.fixture(scope="module")
def alignment(spark, rows) -> TokenAlignment:
    return TokenAlignment(with_clashing_columns(make_dataframe(spark, rows)), *files())


def test_job_matches_brute_force_on_sample(spark):
    expected, _ = brute_force(sample_rows("documents", "doc_id", "text"))
    assert_same_rows(jobs.tokenizer_alignment(spark, sample_folder()), expected)


@pytest.mark.parametrize("frequent_pairs", [0, 60, 1_000_000])
def test_link_statistics_match_with_broadcast_or_joined_counts(
    alignment, rows, frequent_pairs
):
    expected, _ = brute_force(rows)
    assert_same_rows(
        alignment.link_statistics(frequent_pairs).drop("number"),
        [row[:-1] for row in expected],
    )


def test_groups_and_pair_counts_match_brute_force(alignment, rows):
    assert_same_rows(
        alignment.pair_counts(),
        [(*pair, count) for pair, count in brute_force(rows)[1].items()],
    )
    doc_groups = [(doc_id, aligned_token_groups(text)) for doc_id, text in rows]
    assert_same_rows(
        alignment.spelled_groups().drop("number"),
        [(doc_id, spelled(groups)) for doc_id, groups in doc_groups],
    )
    expected = [
        (
            doc_id,
            *(
                [token[0] for group in groups for token in group[side]]
                for side in (0, 1)
            ),
            *([len(group[side]) for group in groups] for side in (0, 1)),
        )
        for doc_id, groups in doc_groups
    ]
    assert_same_rows(alignment.groups().drop("number"), expected)


def test_token_bytes_match_library_decoding():
    tokenizer, processor, (a_bytes, b_bytes) = libraries()
    for token_id in range(0, len(a_bytes), 7):
        assert a_bytes[token_id].decode(errors="replace") == tokenizer.decode(
            [token_id], skip_special_tokens=False
        )
    assert sorted(token for token in a_bytes if len(token) == 1) == [
        bytes([byte]) for byte in range(256)
    ]
    assert (
        b"".join(b_bytes[token_id] for token_id in processor.encode("naïve  \x01 😀"))
        == " naïve  \x01 😀".encode()
    )


def test_handles_empty_input_and_rejects_lossy_tokenizer(spark):
    assert (
        table_to_rows(
            TokenAlignment(make_dataframe(spark, []), *files()).link_statistics()
        )
        == []
    )
    empty_alignment = TokenAlignment(
        make_dataframe(spark, [(1, None), (2, "")]), *files()
    )
    assert_same_rows(
        empty_alignment.link_statistics().drop("number"),
        [(doc_id, *[0] * 6) for doc_id in (1, 2)],
    )
    assert table_to_rows(empty_alignment.pair_counts()) == []
    with pytest.raises(ValueError, match="exact bytes"):
        load_vocabulary(jobs.tokenizer_path("word_bpe_49k.json"))
