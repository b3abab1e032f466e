import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reusetrace.llm import queries
from reusetrace.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpora import in_order, prose
from tests.support import make_df, rows

# All pages in these tests are synthetic.
FIRST, SECOND, CHATTER = (" ".join(prose(seed, 60).split()) for seed in range(3))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12))
    + "</ul>"
)
PARAGRAPHS = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
REPLY = f'<div class="c"><b>A reader</b><p>{CHATTER} {CHATTER}</p></div>'
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<div>{MENU}</div><div><div>{BODY}</div></div><div><p>Imprint and contact</p></div>",
        f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}<td>Call us</table>",
        f"<header>{CHATTER}</header><main>{BODY}<aside>{CHATTER}</aside></main><p>{CHATTER}",
        f'<div class="cookieBanner">{CHATTER}</div><div id="story">{BODY}</div>',
        f'<article>{BODY}</article><div id="comments"><article>{CHATTER * 9}</article></div>',
        f'<article>{BODY}<div class="comment-list"><p>{CHATTER}</div><form>Reply<input></form>',
        f'<body class="sidebar"><div class="has-sidebar tag-ads">{BODY}</div></body>',
        f"<nav>{MENU}<article>{BODY}</article>",
        f"<article>Teaser</article><div><div>{BODY}</div></div>",
        f'<script>var a = "<p>{CHATTER}</p>";</script><!-- <p>{CHATTER} -->{BODY}<style>p {{',
        f'<p hidden>{CHATTER}<div style="display: none">{CHATTER}</div>{BODY}<a href="cut',
        f"<div>{CHATTER}</div><div>{BODY}</div><div><p>Imprint</p></div>",
        f'<div class="a">{CHATTER}</div><div class="b">{BODY}</div>{REPLY * 9}',
        f'<div class="a"><h1>Title</h1></div><div class="b">{PARAGRAPHS}</div>{REPLY}',
        "".join(f'<div class="p">{line}</div>' for line in ARTICLE.split("\n")) + REPLY,
        f'<FORM method="post"><nav>{MENU}</nav>{BODY}<footer>{CHATTER}</footer></FORM>',
        f'<div class="page sidebar-left"><div>{BODY}</div><div class="sidebar">{CHATTER}</div>',
        f'<div id="header"><h1>Site</h1><p>{CHATTER * 9}</div><div class="post">{BODY}</div>',
        f'<article>{BODY}<p class="disclaimer">{CHATTER}<div class="trending">{CHATTER}</article>',
        f'<p>We use cookies.</p><div class="content-sidebar-wrap"><article>{BODY}</article></div>',
        f'<p>We use cookies.</p><div class="content-sidebar-wrap">{BODY}</div><p>Imprint</p>',
        f"<article>{BODY}<article><p>{CHATTER}</p></article></article>",
        f'<div class="lead"><h1>Title</h1><p>{FIRST}<p>Short.</div>'
        f'<div class="more"><p>{SECOND}<p>End.',
        f'<article class="post comments-open"><h2>Title</h2>{PARAGRAPHS}</article>',
        f'<div class="sidebar-right"><h2>Title</h2>{PARAGRAPHS}</div>',
        f'<article><h1>Title</h1><section id="side-effects"><p>{FIRST}</section><p>Short.</p>'
        f'<div class="related-work"><p>{SECOND}<p>End.</div></article>',
        f'<article class="post allow-comments"><h2>Title</h2>{PARAGRAPHS}</article>',
        f"<article>{BODY}<section><h2>Comments (1)</h2><p>{CHATTER}</section></article>",
        f"<div>{BODY}</div><div><h3>2 comments</h3><div><p>{CHATTER}</div><p>{CHATTER}</div>",
        f"<div>{BODY}</div><article><h3>Also</h3><p>{CHATTER[:200]}</article>",
        f"<article>{BODY}</article><div><article><h3>Also</h3><p>{CHATTER}</article></div>",
        f"<div><h1>Title</h1><p>{FIRST}</div><div><p>Short.</div><div><p>{SECOND}<p>End.</div>",
        f"<div>{BODY}</div><div>© {CHATTER}</div>",
    ],
    ids=range(34),
)
def test_extracts_article_from_surrounding_boilerplate(page):
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="header"><h1>Site</h1><p>A motto</p>{MENU}</div>',
        f"<header><h1>Site</h1><p>{CHATTER}</p></header><footer>{CHATTER}</footer>",
    ],
    ids=["named_header", "header_element"],
)
def test_site_header_is_not_extracted_as_article(page):
    assert extract_page_text(page) == ""


@pytest.mark.parametrize(
    "top", ["<h1>Site</h1><p>~", "<div><h1>Site</h1></div><div><p>~</div>"]
)
def test_prefers_long_post_over_site_name_and_notice(top):
    notice = f"{CHATTER[:90]}."
    post = [FIRST, SECOND] * 3
    page = f"{top.replace('~', notice)}<div><p>{'<p>'.join(post)}</div>"
    assert extract_page_text(page) == "\n".join(post)


def test_keeps_section_with_boilerplate_like_heading_or_anchor():
    section = '<section id="side-effects"><h2 id="search">Side effects</h2><p>None.</p></section>'
    assert (
        extract_page_text(f"{BODY}<h2>Comments</h2><p>{CHATTER}")
        == f"{ARTICLE}\nComments\n{CHATTER}"
    )
    assert (
        extract_page_text(f"<article>{BODY}{section}</article>")
        == f"{ARTICLE}\nSide effects\nNone."
    )


def reference_line_blocks(lines):
    """Return the text of the dense blocks, starting at the first sufficiently long one.

    Blocks are separated by three or more blank lines and scored by their densest three-line window.
    """
    blocks = [
        block.strip("\n").split("\n") for block in re.split("\n{4,}", "\n".join(lines))
    ]
    peaks = [
        max(len("".join(block[i : i + 3])) for i in range(len(block)))
        for block in blocks
    ]
    sizes = [len("".join(block)) for block in blocks]
    main_peak = peaks[sizes.index(max(sizes))]
    dense_indices = [
        i
        for i, peak in enumerate(peaks)
        if peak >= min(main_peak, max(80, 0.3 * main_peak))
    ]
    start = min(i for i in dense_indices if sizes[i] >= 0.15 * max(sizes))
    return "\n".join(
        line or "link" for i in dense_indices if i >= start for line in blocks[i]
    )


def test_pages_without_semantic_tags_match_line_block_reference():
    rng = random.Random(0)
    for _ in range(500):
        lines = [
            "x" * rng.choice([0, 0, 0, 0, 0, 0, 9, 30, 70, 400]) for _ in range(40)
        ]
        page = "".join(f"<p>{line or '<a href=/>link</a>'}</p>" for line in lines)
        assert extract_page_text(page) == reference_line_blocks(lines)


def test_inline_ad_does_not_truncate_article():
    advert = '<div><div><div class="ad">Buy now</div></div></div>'
    assert (
        extract_page_text(f"<article><p>{FIRST}{advert}<p>Bye.</article>")
        == f"{FIRST}\nBye."
    )
    assert (
        extract_page_text(f"<div><p>{FIRST}{advert}<p>{SECOND}</div>")
        == f"{FIRST}\n{SECOND}"
    )


def test_splits_blocks_normalizes_whitespace_and_decodes_entities():
    page = """<ARTICLE><header><h1 title="a > b"> A &amp;amp; B </h1></header>
        <p>un<b>believ</b>able,\n\t <a href=x>says</a>&nbsp;1 < 2 &lt;p&gt; &#x1F600;<br>next
        <ul><li>one<li>two</ul></ARTICLE>"""
    assert (
        extract_page_text(page)
        == "A &amp; B\nunbelievable, says 1 < 2 <p> \U0001f600\nnext\none\ntwo"
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a ", "<", "</x>", '<p a="', "<!--", "&#1", "<title ", "<b id=ad><h1>"],
)
def test_pathological_markup_parses_in_linear_time(piece):
    assert FIRST in extract_page_text(f"<p>{FIRST}</p>{piece * 50_000}")


def test_decodes_very_long_character_references():
    assert extract_page_text(f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;") == "a\ufffdbA"


@given(
    st.lists(
        st.sampled_from(
            [*'<>/ ="&a\n', "<p>", "</p>", "<nav>", "<article>", "<a href>"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_pages(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, MENU),
        (None, BODY),
        (4, BODY),
        (4, BODY),
        (5, BODY * 3000),
    ]
    texts = ["", "", "", ARTICLE, ARTICLE, ARTICLE, "\n".join([ARTICLE] * 3000)]
    schema = "page_id long, html string, text string"
    extracted = extract_main_text(
        make_df(spark, [(*page, "old") for page in pages], schema)
    )
    assert rows(extracted) == in_order(
        (page[0], text) for page, text in zip(pages, texts)
    )
    assert extract_main_text(make_df(spark, [], schema)).isEmpty()


def test_query_extracts_text_blocks_of_each_article(spark, data_dir):
    expected = []
    for page_id, url, page in rows(
        pq.read_table(data_dir / "sf0.01" / "pages.parquet")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
        assert extract_page_text(page.replace("article>", "div>")) == text
        if len(text) > 300:
            assert (
                extract_page_text(
                    re.sub('(article|footer|nav|div class="ad")>', "div>", page)
                )
                == text
            )
    assert rows(queries.page_main_text(spark, str(data_dir / "sf0.01"))) == expected
