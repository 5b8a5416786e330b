"""Tests for main text extraction on synthetic sites, and for alignment against a reference LCS implementation."""

import html
import os
import random
import re
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest

from cityledger.llm import alignment, jobs
from cityledger.llm.extraction import NEIGHBOURS, PARAGRAPH_LENGTH, extract_main_text
from cityledger.llm.page_layout import BlockRole, extract_blocks
from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpus import (
    make_dataframe,
    random_prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
EXPECTED_TEXT_BY_HTML = {
    "<article><h1>A &amp; B</h1><p>one\n <b>t</b>wo&nbsp;&#x41;<p>three<br>four": "A & B\none two A\nthree\nfour",
    "<nav>Home</nav><main><p>Text</p><aside>More</aside></main><div>Legal</div><footer>End</footer>": "Text",
    "<article><header><h1>Title</h1><p>By me</header><p>Body <span class='share-bar'>Tweet</span>": "Title\nBody",
    "<article><p>Body</p><section id='comments'><article><p>First!</p></article></section></article>": "Body",
    "<script>var a = '</p><p>x';</script><style>p{}</style><!-- <p>y --><p title='a>b'>1 < 2</p>": "1 < 2",
    "<body class='has-sidebar'><div class='cookieNotice'>Accept</div><form><p>Mail</p></form><p>Text": "Text",
    "<form><div class=ad>Buy</div><article><p>Within a form</p></article></form>": "Within a form",
    "<p hidden>a</p><p style='display: none'>b</p><svg><text>c</text></svg><p>d</b></div></p><a href='": "d",
    "<div><a href='/'>Home</a> <a href='/b'>News</a></div><div>Read <a href='/'>this</a> text</div>": "Read this text",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
    "<div class='content-sidebar-wrap'><article><p>Story</p></article></div><p>End": "Story",
    "<div class=sidebar><article><p>The story</p></article></div><div>Legal</div>": "The story",
    "<article class='post comments-open'><p>Story</p></article>": "Story",
    "<article><p>One</p><section id='related-work'><h2 id='social'>Two</h2><p>Three": "One\nTwo\nThree",
    "<article><pre>x <span class='hljs-comment'># y</span> <span class='comment-block'>z</span>": "x # y z",
    "<div class='sticky-header'><h1>Title</h1><p>The story</p></div>": "Title\nThe story",
    "<div class=post><p>The whole story</p></div><article><p>Teaser</p></article>": "The whole story",
    "<p>A story</p><div class=comments><p>A comment that is far longer than the story": "A story",
    "<svg><title/></svg><article><p>Story</p></article>": "Story",
    "<h1><a href='/x'>Headline</a></h1><div><a href='/y'>Source</a></div><p>Story": "Headline\nSource\nStory",
    f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;": "a\ufffdbA",
    "plain text": "plain text",
    "<nav>Only a menu</nav>": "",
    "": "",
    None: "",
}


def make_non_semantic_page(section: str, article: str) -> str:
    """Build a page whose markup does not distinguish the article from the boilerplate."""
    lines = [
        f"Welcome to the {section} desk",
        "Call us on weekdays",
        *article.split("\n"),
        f"All {section} rights kept",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_extracts_article_from_every_sample_page(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected_rows = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in sample_rows("pages", "page_id", "html")
    ]
    assert_same_rows(
        jobs.page_main_text(spark, sample_folder()).select(
            "page_id", "text", "n_chars"
        ),
        expected_rows,
    )


def test_pages_without_neighbours_use_markup_only(spark):
    rows = [(page_id, None, page) for page_id, page in enumerate(EXPECTED_TEXT_BY_HTML)]
    extracted_df = extract_main_text(make_dataframe(spark, rows, PAGE_SCHEMA))
    assert_same_rows(
        extracted_df.select("page_id", "text"),
        [*enumerate(EXPECTED_TEXT_BY_HTML.values())],
    )


@pytest.mark.parametrize("pages_per_block", [1, 4, 1000])
def test_removes_template_shared_with_nearest_page(any_spark, pages_per_block):
    rng = random.Random(1)
    articles = {
        f"{scheme}://{host}/{section}/{i}": random_prose(rng)
        for scheme, host in (("http", "one.example"), ("https", "Two.example"))
        for section in ("arts", "news", "sport")
        for i in range(5)
    }
    articles["http://one.example/news/2?print"] = articles["http://one.example/news/2"]
    rows = [
        (None, url, make_non_semantic_page(url.split("/")[3], article))
        for url, article in articles.items()
    ]
    extracted_df = extract_main_text(
        make_dataframe(any_spark, rows, PAGE_SCHEMA), pages_per_block=pages_per_block
    )
    assert_same_rows(
        extracted_df.select("url", "text", "n_template_lines"),
        [(*item, 3) for item in articles.items()],
    )


def extract_texts(spark, pages: dict[str, str]) -> list[str]:
    rows = [
        (page_id, f"http://{url}", page)
        for page_id, (url, page) in enumerate(pages.items())
    ]
    return [
        page.text
        for page in sorted(
            extract_main_text(make_dataframe(spark, rows, PAGE_SCHEMA)).collect()
        )
    ]


def test_removes_boilerplate_in_all_articles_but_keeps_quote_in_some(spark):
    articles = [random_prose(random.Random(seed), 1) for seed in range(5)]
    articles[:2] = (f"{article}\nA famous quotation." for article in articles[:2])
    template = "<article><p>{}</p><p>Subscribe to our newsletter today.</p><div>Follow us</div></article>"
    pages = {
        f"{i // 3}.example/{i}": template.format(article.replace("\n", "<p>"))
        for i, article in enumerate(articles)
    }
    assert extract_texts(spark, pages) == articles


def test_article_versions_keep_their_text_regardless_of_overlap(spark):
    rng, articles = random.Random(3), {}
    for n_shared, n_versions in [*((n_shared, 2) for n_shared in range(1, 10)), (8, 5)]:
        shared_paragraphs = [
            random_prose(rng, 3).replace("\n", " ") for _ in range(n_shared)
        ]
        for version in range(n_versions):
            unique_paragraphs = [
                random_prose(rng, 3).replace("\n", " ") for _ in range(9 - n_shared)
            ]
            articles[f"{n_shared}-{n_versions}.example/{version}"] = "\n".join(
                shared_paragraphs + unique_paragraphs
            )
    pages = {
        url: "<a href=/>Home</a><p>" + article.replace("\n", "<p>")
        for url, article in articles.items()
    }
    assert extract_texts(spark, pages) == list(articles.values())


def test_removal_by_class_or_id_requires_match_in_neighbour(spark):
    articles = [random_prose(random.Random(seed), 1) for seed in range(3)]
    template = "<div class='promo-spring'>Offer {0}</div><p>{1}</p><div id=comments><p>Reader {0}<p>Answer {0}</div>"
    pages = {
        f"a.example/{i}": template.format(i, article)
        for i, article in enumerate(articles)
    }
    pages[
        "a.example/0"
    ] += "<section id=cookies><p>Bake them for ten minutes.</section>"
    assert extract_texts(spark, pages) == [
        f"{articles[0]}\nBake them for ten minutes.",
        *articles[1:],
    ]


def lcs_positions(left: list, right: list) -> set[int]:
    """Return the indices in `left` of a longest common subsequence, using the standard DP table and traceback."""
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for row, col in np.ndindex(len(left), len(right)):
        diagonal = table[row, col] + (left[row] == right[col])
        table[row + 1, col + 1] = max(
            table[row, col + 1], table[row + 1, col], diagonal
        )
    indices, row, col = set(), len(left), len(right)
    while row and col:
        if left[row - 1] == right[col - 1]:
            indices.add(row - 1)
        move_left = table[row, col - 1] == table[row, col]
        row, col = (
            (row - 1, col - 1)
            if row - 1 in indices
            else (row - (not move_left), col - move_left)
        )
    return indices


def brute_force_page_diff(rows: list[tuple]) -> list[tuple]:
    """Compute the expected extraction, considering every other page on the same host as a candidate neighbour."""
    pages = sorted(
        (urlsplit(url).netloc, urlsplit(url).path, page_id, list(extract_blocks(page)))
        for page_id, url, page in rows
    )
    results = []
    for page_index, (host, path, page_id, blocks) in enumerate(pages):
        candidates = [
            (os.path.commonprefix([path, other[1]]), i, other[3])
            for i, other in enumerate(pages)
            if other[0] == host
        ]
        candidates = sorted(
            (c for c in candidates if c[1] != page_index),
            key=lambda c: (-len(c[0]), abs(c[1] - page_index)),
        )
        keys, weights = [block.key for block in blocks], [
            len(b.key) ** 2 * (b.role >= BlockRole.FREE) for b in blocks
        ]
        neighbours = [
            (prefix.count("/"), lcs_positions(keys, [b.key for b in other_blocks]))
            for prefix, _, other_blocks in candidates[:NEIGHBOURS]
        ]
        voters = [
            (depth, common)
            for depth, common in neighbours
            if 2 * sum(weights[i] for i in common) < sum(weights)
        ]
        closest_voters = [
            voter for voter in voters if voter[0] == max(depth for depth, _ in voters)
        ]
        removed_indices = set()
        for block_index, block in enumerate(blocks):
            matches, votes, closest_votes = (
                [block_index in common for _, common in group]
                for group in (neighbours, voters, closest_voters)
            )
            has_majority = any(
                2 * sum(group) > len(group) for group in (votes, closest_votes)
            )
            min_votes = 2 if len(block.key) >= PARAGRAPH_LENGTH else 1
            is_template = (
                all(votes) if block.role is BlockRole.ARTICLE else has_majority
            ) and sum(votes) >= min_votes
            if (
                any(matches)
                if block.role in (BlockRole.NAMED, BlockRole.LINK)
                else is_template
            ):
                removed_indices.add(block_index)
        content_blocks = [
            block
            for block_index, block in enumerate(blocks)
            if block_index not in removed_indices
            and block.role is not BlockRole.OUTSIDE
        ]
        results.append(
            (
                page_id,
                "\n".join(line for block in content_blocks for line in block.lines),
                len(removed_indices),
            )
        )
    return results


def test_job_matches_brute_force_pairing_and_alignment(large_spark, tmp_path):
    rng, rows = random.Random(4), []
    notices = [f"<div>Notice {i}</div>" for i in range(6)]
    notices += [f"<p>{'Long notice. ' * 9}", "<a href=/>Home</a>"]
    for page_id in range(120):
        lines = [notice for notice in notices if rng.random() < 0.6]
        lines.insert(
            rng.randint(0, len(lines)),
            f"<p>{random_prose(rng, 2)}</p><div class=ad>Offer {page_id}</div>",
        )
        url = f"http://{rng.choice('aaab')}.example/{rng.choice('xyz')}/{rng.randrange(4)}/{page_id}"
        rows.append(
            (
                page_id,
                url,
                rng.choice(["", "", "<nav>Menu</nav><article>"]) + "".join(lines),
            )
        )
    make_dataframe(large_spark, rows, PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    extracted_df = jobs.page_main_text(large_spark, str(tmp_path))
    assert_same_rows(
        extracted_df.select("page_id", "text", "n_template_lines"),
        brute_force_page_diff(rows),
    )


def test_handles_duplicate_rows_long_pages_clashing_columns_and_empty_input(spark):
    long_article = "\n".join(f"line {i}" for i in range(30_000))
    rows = [(1, "http://a.example/x", "<p>Twice</p>")] * 2
    rows += [
        (page_id, f"http://b.example/{page_id}", make_non_semantic_page("a", text))
        for page_id, text in ((2, long_article), (3, "x" * 99))
    ]
    pages_df = with_clashing_columns(
        make_dataframe(spark, rows, PAGE_SCHEMA)
    ).selectExpr("*", "'old' AS text")
    extracted_df = extract_main_text(pages_df).select("page_id", "text", "key")
    assert_same_rows(
        extracted_df,
        [(1, "Twice", "mine")] * 2 + [(2, long_article, "mine"), (3, "x" * 99, "mine")],
    )
    assert table_to_rows(extract_main_text(pages_df.limit(0))) == []


@pytest.mark.parametrize("most_cells", [4, 10**6])
def test_alignment_returns_longest_common_subsequence(monkeypatch, most_cells):
    monkeypatch.setattr(alignment, "_MOST_CELLS", most_cells)
    rng = np.random.default_rng(1)
    for _ in range(400):
        left, right = (
            rng.integers(0, 5, rng.integers(0, 24)).tolist() for _ in range(2)
        )
        subsequence, right_iter = [
            left[i] for i in alignment.find_lcs_indices(left, right)
        ], iter(right)
        assert len(subsequence) == len(lcs_positions(left, right)) and all(
            value in right_iter for value in subsequence
        )
