"""Tests for site boilerplate removal and main text extraction. All sites are synthetic."""

import pytest

from giftledger.llm import markup, site_templates
from tests.llm.support import PAGES_SCHEMA, generate_text, with_conflicting_columns
from tests.support import to_multiset, collect_by_key, frame


def main_text(spark, pages):
    return site_templates.extract_main_text(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, pages).coalesce(3))
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        ("plain &amp; <b>si</b>mple&nbsp;\n text &#233;", ["plain & simple text é"]),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>x",
            ["x"],
        ),
        ("<p><b>a<br><p>b<ul><li>c<li>d</ul>e", ["a", "b", "c", "d", "e"]),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><footer>f</footer>",
            ["x"],
        ),
        (
            "<p>before<article><header><h1>x</h1></header>y</article><p>after",
            ["x", "y"],
        ),
        (
            "<article>x<div id='comments'><article>c</article></div><form>f</form></article>",
            ["x"],
        ),
        (
            "<div class=has-sidebar>x<div class=topAd>a</div><p class=adder>y</div>",
            ["x", "y"],
        ),
        ("<form><div>search</div><main><p>x<p hidden>h</main></form>", ["x"]),
        (
            "<p><a href=a>Home</a> | <a href=b>Blog</a></p>See <a href=x>it</a> now",
            ["See it now"],
        ),
        ("<p class='ad'>a<p>x</span></div><![odd]>y", ["x", "y"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"a&#{'9' * 5000};b", ["a\ufffdb"]),
        (
            "<p>notice<div><div><h1>T</h1></div>the whole story</div><p>re",
            ["notice", "T", "the whole story", "re"],
        ),
        (
            "<div><h1>T</h1>lead</div><div>the whole story</div>",
            ["T", "lead", "the whole story"],
        ),
    ],
    ids=range(14),
)
def test_extracts_text_blocks_from_single_page(html, expected):
    assert [text for text, _ in markup.extract_text_blocks(html)[1]] == expected


def test_subtree_hash_depends_on_path_and_content_but_not_attributes():
    def get_subtree_hash(html):
        return markup.extract_text_blocks(html)[1][0][1]

    base_hash = get_subtree_hash("<div>a<p>b</p></div>")
    assert base_hash == get_subtree_hash("<div id='x1'> a <p><i>b</i></div><p>other")
    assert base_hash not in (
        get_subtree_hash("<div>a<p>c</p></div>"),
        get_subtree_hash("<section><div>a<p>b</p></div>"),
    )


def test_removes_repeated_subtrees_per_host(spark):
    def make_page(page_id, host, body):
        return (
            page_id,
            f"https://{host}/{page_id}",
            f"<div><p>Welcome</p></div>{body}<div>Imprint</div>",
        )

    host_variants = ["a.example", "user@A.example:80"]
    pages = [make_page(n, host_variants[n % 2], f"<p>text {n}") for n in range(8)]
    pages += [make_page(n, "small.example", f"<p>text {n}") for n in range(10, 14)]
    pages += [make_page(n, "a.example", "<p>a much copied page") for n in range(20, 50)]
    assert collect_by_key(
        main_text(spark, pages), "page_id", "text", "template_blocks"
    ) == {
        **{n: (f"text {n}", 2) for n in range(8)},
        **{n: (f"Welcome\ntext {n}\nImprint", 0) for n in range(10, 14)},
        **{n: ("a much copied page", 2) for n in range(20, 50)},
    }


def test_keeps_headline_sibling_sections_unless_repeated(spark):
    pages, expected = [], {}
    for n, tag in enumerate(["main", "body"] * 5):
        lead = generate_text(120, n)[:699] + "."
        body = generate_text(60, -n - 20)[:299] + "."
        article = f"<section><h1>Title {n}</h1><p>{lead}</section>"
        article += f"<section><h2>More {n}</h2><p>{body}</section>"
        pages.append((n, "http://a.example", f"<{tag}><p>Welcome</p>{article}</{tag}>"))
        expected[n] = f"Title {n}\n{lead}\nMore {n}\n{body}"
    assert collect_by_key(main_text(spark, pages), "page_id", "text") == expected


def test_removes_per_layout_boilerplate_and_keeps_revised_articles(spark):
    layouts = [f"<html lang={language}><div>" for language in ("en", "fr", "de")]
    layouts += ["<section>", "<div><div>", "<article>"]
    main_texts = [f"text {n}" for n in range(120)]
    html_docs = [
        f"{layouts[n % 6]}<p>{text}<p>notice {n % 6}"
        for n, text in enumerate(main_texts)
    ]
    main_texts += [f"a story\nrevision {n}" for n in range(6)]
    html_docs += [f"<center><p>a story<p>revision {n}" for n in range(6)]
    pages = [(n, "http://a.example", html) for n, html in enumerate(html_docs)]
    assert collect_by_key(main_text(spark, pages), "page_id", "text") == dict(
        enumerate(main_texts)
    )


def test_keeps_frequent_quotes_and_removes_boilerplate_within_articles(spark):
    main_texts = [f"text {n}\na quotation" if n % 2 else f"text {n}" for n in range(12)]
    articles = [
        f"<article><p>{text.replace('\n', '<p>')}<p>Follow us</article>"
        for text in main_texts
    ]
    articles.append("<article><p>Follow us</article>")
    pages = [(n, "http://a.example", html) for n, html in enumerate(articles)]
    expected = dict(enumerate([*main_texts, "Follow us"]))
    assert collect_by_key(main_text(spark, pages), "page_id", "text") == expected


def test_returns_one_row_per_page_for_edge_cases(spark):
    long_text = generate_text(200_000)
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "nonsense", f"<p>{long_text}"),
        *[(3, None, "x")] * 6,
    ]
    assert to_multiset(main_text(spark, pages).select("page_id", "url", "text")) == {
        (1, None, ""): 1,
        (2, "", ""): 1,
        (None, "nonsense", long_text): 1,
        (3, None, "x"): 6,
    }
    assert main_text(spark, []).isEmpty()


# Deliberately malformed HTML, paired with the expected text blocks.
MALFORMED_PAGES = {
    "cut_off_tag": ('<p>kept</p><p>too <a href="/x', ["kept", "too"]),
    "unclosed_quotes": (
        "<p class='a>one</p><p id=\"b>two</p><p>3 < 4",
        ["one", "two", "3 < 4"],
    ),
    "endless_tag": ("<p>kept</p>" + "<a " * 100_000, ["kept"]),
    "endless_quoted_tag": ("<p>kept</p>" + '<a b=">" ' * 100_000, ["kept"]),
    "endless_comment": ("<p>kept</p>" + "<!-- " * 100_000, ["kept"]),
    "stray_end_tags": (
        "<b><div>" + "<i>x" * 100_000 + "</b>" * 100_000,
        ["x" * 100_000],
    ),
}


@pytest.mark.parametrize("name", MALFORMED_PAGES)
def test_parser_skips_malformed_markup_without_hanging(name):
    html, expected_blocks = MALFORMED_PAGES[name]
    assert [text for text, _ in markup.extract_text_blocks(html)[1]] == expected_blocks
