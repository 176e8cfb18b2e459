"""Tests for main text extraction from HTML pages. All pages are synthetic."""

from __future__ import annotations

import html
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firstlook import lookups, scratch
from firstlook.llm import html_extraction, queries
from firstlook.llm.page_outline import PageOutline
from firstlook.scratch import create_literal_table
from tests.llm.corpus import prose
from tests.support import assert_rows, rows, read_table_rows

PAGE_SCHEMA = "page_id long, url string, html string"
BODY = " ".join(prose(40, 1).split())
CASES = {
    "furniture": (
        f"""<title>Tab</title><header><h1>Site</h1></header><nav>Home</nav>
        <div class="cookieNotice">Accept</div><main><article class="post tag-cookies">
        <header><h1>Head<i>line</i></h1><span>By someone</span></header><p>{BODY}
        <div class="ad-slot">Buy</div><script>let a = "<p>no</p>"</script><p hidden>Unseen
        <h2 id="comments-on-style">Part</h2><ul><li>One<li>Two <a href=x>link</a></ul>
        <form><label>Mail<input></label></form><footer>Tags</footer>
        <section id="comments"><article><p>{BODY * 9}</article></section></article></main>
        <aside>{BODY * 9}</aside>""",
        f"Headline\n{BODY}\nPart\nOne\nTwo link",
    ),
    "references and space": (
        "<p> a &amp;\n\tb&nbsp;&#233;&lt;i&gt; <!-- c --><b>d</b>e<br>f</p>",
        "a & b é<i> de\nf",
    ),
    "several sections": (
        f"<article><h1>T</h1><div><div><p>{BODY}</div></div><section><p>End</section></article>",
        f"T\n{BODY}\nEnd",
    ),
    "a form around everything": (
        f"<form><div class=menu>Home</div><div><h1>T</h1><p>{BODY}</div></form>",
        f"T\n{BODY}",
    ),
    "unmarked siblings": (
        f"<header><h1>Site</h1></header><div>Hello</div><div><p>{BODY}</div><div><p>Imprint</div>",
        BODY,
    ),
    "unmarked long comments": (
        f"<div><div><h1>T</h1><p>{BODY}</div><div>{f'<div>Someone<p>{BODY}</div>' * 2}</div></div>",
        f"T\n{BODY}",
    ),
    "headline apart from the body": (
        f"<div><div><h1>T</h1><p>Lead</div><div><p>{BODY}</div></div><div>Imprint</div>",
        f"T\nLead\n{BODY}",
    ),
    "paragraph of links": (
        f"<div><p>{BODY}<p><a>a</a> <a>b</a> <a>c</a></div>",
        f"{BODY}\na b c",
    ),
    "layout table": (
        f"<table><tr><td>Hello<td><p>{BODY}<tr><td>A<td>Imprint</table>",
        BODY,
    ),
    "passages": (
        f"<div class=text><p>{BODY}</div><div class=text>End</div>",
        f"{BODY}\nEnd",
    ),
    "unmarked menu": (f"<div><a>One</a> <a>Two</a> <a>Three</a></div><p>{BODY}", BODY),
    "highlighted code": (
        '<article><pre><code>x = 1 <span class="token comment"># one</span></code></pre></article>',
        "x = 1 # one",
    ),
    "article named like furniture": (
        f'<article class="comments-open"><h1>T</h1><p>Short</article><div id=comments>{BODY}</div>',
        "T\nShort",
    ),
    "misnested inline element": (
        f"<font><article><h1>T</h1><p>{BODY}</font><p>End</article><div>Imprint</div>",
        f"T\n{BODY}\nEnd",
    ),
    "wrapper named like a sidebar": (
        f'<div class="layout sidebar-right"><article><h2>T</h2><p>{BODY}</article></div><p>Imprint',
        f"T\n{BODY}",
    ),
    "post that takes comments": (
        f'<div class="post comments-open"><h2>T</h2><p>{BODY}</div><div class=comments>{BODY * 99}',
        f"T\n{BODY}",
    ),
    "nothing but a named container": (
        f"<div class=sidebar><p>{BODY}</div><div>Imprint",
        BODY,
    ),
    "subjects named like furniture": (
        f"""<article><p>{BODY}<section id="side-effects"><h2>A</h2><p>a</section>
        <section id="related-work"><p>b</section><div class="related-posts"><p>No</div>
        <div class="share-with-friends"><a>No</a></div></article>""",
        f"{BODY}\nA\na\nb",
    ),
    "inline names": (
        """<h2><span id="Social_life">Life</span></h2><p>The <a class="related-link">minister</a>
        said <span class="share-price">12.5</span> today.""",
        "Life\nThe minister said 12.5 today.",
    ),
    "lead in the header": (
        f"<article><header><h1>T</h1><p>A <b>lead</b></p>Today</header><p>{BODY}</article>",
        f"T\nA lead\n{BODY}",
    ),
    **{
        f"unmarked comments, {name}": (
            f"<div><div><h1>T</h1>{f'<p>{BODY}' * num_paragraphs}</div>{comments}</div>",
            "T" + f"\n{BODY}" * num_paragraphs,
        )
        for name, num_paragraphs, comments in [
            ("signed", 1, f"<div>{f'<div><p>Someone<p>{BODY}</div>' * 6}</div>"),
            ("anonymous", 1, f"<div><p>{BODY}</div>" * 6),
            ("in one block", 2, f"<div>{f'<p>{BODY}' * 12}</div>"),
        ]
    },
    "long introduction before headed parts": (
        f"<div><div><h1>T</h1><p>{BODY}<p>{BODY}</div>{f'<div><h2>U</h2><p>{BODY}</div>' * 9}",
        f"T\n{BODY}\n{BODY}" + f"\nU\n{BODY}" * 9,
    ),
    "a container for each paragraph": (
        f"<div><div><h1>T</h1><p>Lead</div>{f'<div><p>{BODY}</div>' * 6}</div>",
        "T\nLead" + f"\n{BODY}" * 6,
    ),
    "many stray end tags": (
        "<b><div>" + "<i>" * 20_000 + "</b>" * 20_000 + "deep",
        "deep",
    ),
    "cut off": ("<![odd[x]]><article><p>Kept</p><p>too<a href=", "Kept\ntoo"),
    "only furniture": ("<nav>Home</nav><footer>Imprint</footer>", ""),
    "endless number": (f"<p>a&#{'9' * 5000};b", "a\ufffdb"),
    "plain text": ("1 < 2", "1 < 2"),
    "deep": ("<div>" * 20_000 + "deep", "deep"),
}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text_from_single_page(name):
    page, expected = CASES[name]
    assert PageOutline(page).main_text([])[0] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- & &# ; = ' p li td a div script x".split() + [" "]
        )
    )
)
def test_parser_does_not_raise_on_malformed_markup(fragments):
    PageOutline("".join(fragments)).main_text(["body>div"])


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.BROADCAST_BYTES])
def test_learned_host_path_overrides_page_heuristic(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)

    def make_page(index: int, text: str) -> str:
        return f'<div class="left n{index}"><p>{text}</p></div><div class="right"><p>{BODY}</div>'

    texts = ["Short.", *[BODY * 3] * 6, BODY * 5000]
    pages = [
        (n, f"https://me@News.example:80/{n}", make_page(n, text))
        for n, text in enumerate(texts)
    ]
    pages += [
        (10, "http://other.example/", make_page(0, "Short.")),
        (11, "http://news.example/", "<section><p>Another template</section>"),
        (12, "http://news.example/", None),
        (None, None, "<p>No address"),
        pages[0],
    ]
    texts += [BODY, "Another template", "", "No address", "Short."]
    pages_df = create_literal_table(spark, pages, PAGE_SCHEMA).withColumn(
        "host", F.lit("clash")
    )
    extracted_df = html_extraction.extract_main_text(pages_df)
    assert_rows(
        extracted_df.drop("path"), [(*row[:2], text) for row, text in zip(pages, texts)]
    )
    expected_host_path = ("news.example", "body>div.left.n", 7, 7 / 11)
    assert rows(html_extraction.learn_host_paths(pages_df)) == [expected_host_path]


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.BROADCAST_BYTES])
def test_host_with_many_templates_retains_all_learned_paths(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    pages, expected = [], []
    for name in string.ascii_lowercase:
        for text in ["Short.", *[BODY * 3] * 3]:
            inner_html = (
                f"<div class=left><p>{text}</div><div class=right><p>{BODY}</div>"
            )
            pages.append(
                (
                    None,
                    "http://a.example/",
                    f'<div class="page x{name}">{inner_html}</div>',
                )
            )
            expected.append((text, f"body>div.page.x{name}>div.left"))
    pages_df = create_literal_table(spark, pages, PAGE_SCHEMA)
    for paths_df in (None, html_extraction.learn_host_paths(pages_df)):
        extracted_df = html_extraction.extract_main_text(pages_df, paths=paths_df)
        assert_rows(extracted_df.select("text", "path"), expected)


def test_checksums_match_crc32_of_container_paths():
    page = "<nav><div>Home</div></nav><span><div class=a><ul><li>a<section></section></ul></div>"
    paths = [b"body", b"body>div.a", b"body>div.a>ul>li>section"]
    _, _, candidates, empty_checksums = PageOutline(page).ballot()
    assert [candidate.checksum for candidate in candidates] + empty_checksums == list(
        map(zlib.crc32, paths)
    )


def extract_single_host_texts(spark, pages: list[str]) -> list[str]:
    page_rows = [(n, "http://a.example/", page) for n, page in enumerate(pages)]
    extracted_df = html_extraction.extract_main_text(
        create_literal_table(spark, page_rows, PAGE_SCHEMA)
    )
    return [text for _, _, text, _ in sorted(rows(extracted_df))]


def test_learned_path_overrides_boilerplate_class_names(spark):
    def make_page(text: str, comments: str) -> str:
        inner_html = (
            f"<div class=sidebar><p>{text}</div><div class=comments><p>{comments}</div>"
        )
        return f'<div class="content-sidebar-wrap">{inner_html}</div>'

    texts = ["Short.", *(" ".join(prose(80, n).split()) for n in range(7))]
    assert (
        extract_single_host_texts(spark, [make_page(text, BODY) for text in texts])
        == texts
    )


def test_excludes_boilerplate_container_repeated_across_articles(spark):
    def make_page(title: int, text: str) -> str:
        inner_html = (
            f"<div class=a><p>{text}</div><p>A common line<div class=b>Support us</div>"
        )
        return f"<article><h1>{title}</h1>{inner_html}</article>"

    texts = [" ".join(prose(40, n).split()) for n in range(6)]
    expected = [f"{n}\n{text}\nA common line" for n, text in enumerate(texts)]
    assert (
        extract_single_host_texts(
            spark, [make_page(*args) for args in enumerate(texts)]
        )
        == expected
    )
    retitled_texts = extract_single_host_texts(
        spark, [make_page(n, BODY) for n in range(6)]
    )
    assert retitled_texts == [f"{n}\n{BODY}\nA common line" for n in range(6)]


def test_path_voting_counts_losses_regardless_of_text_length(spark):
    teasers = "".join(
        f"<div class={name}><p>A teaser</div>" for name in string.ascii_lowercase
    )
    pages = [
        (
            n,
            "//a.example",
            f"<div class=big>{BODY * 30}</div>{teasers}<div class=odd>{text}</div>",
        )
        for n, text in enumerate([BODY * 60] * 2 + ["x"] * 5)
    ]
    paths_df = html_extraction.learn_host_paths(
        create_literal_table(spark, pages, PAGE_SCHEMA)
    )
    assert rows(paths_df.select("path", "votes")) == [("body>div.big", 5)]


def test_path_join_spreads_skewed_host_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    original_attach = lookups.LookupTable.attach
    joined_dfs = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)

    def attach_spy(*args):
        joined_dfs.append(original_attach(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(lookups.LookupTable, "attach", attach_spy)
    pages_df = session.range(2000).selectExpr(
        "id AS page_id", "'a.example' AS url", "'<p>x' AS html"
    )
    assert (
        html_extraction.extract_main_text(pages_df).filter("text = 'x'").count() == 2000
    )
    partition_counts = rows(joined_dfs[0].groupBy(F.spark_partition_id()).count())
    assert max(size for _, size in partition_counts) < 1000


def test_learns_separate_path_per_host_template(spark):
    flat_html = f"<div><p>{BODY}</div><div>Imprint</div>"
    nested_html = f"<div><div>Weather</div><div><p>{BODY}</div></div>"
    pages = [
        (n, "http://mixed.example/", nested_html if n < 3 else flat_html)
        for n in range(7)
    ]
    extracted_df = html_extraction.extract_main_text(
        create_literal_table(spark, pages, PAGE_SCHEMA)
    )
    paths = ["body>div>div[2]"] * 3 + ["body>div"] * 4
    assert_rows(
        extracted_df.drop("url"), [(n, BODY, path) for n, path in enumerate(paths)]
    )


def test_occasional_notice_does_not_change_learned_path(spark):
    def make_page(notice: str) -> str:
        return (
            f"<div>Hello</div>{notice}<div><h1>T</h1><p>{BODY}</div><div>Imprint</div>"
        )

    notices = ["<div>Closed on Monday</div>", *[""] * 5]
    pages = [
        (n, "http://shop.example/", make_page(notice))
        for n, notice in enumerate(notices)
    ]
    extracted_df = html_extraction.extract_main_text(
        create_literal_table(spark, pages, PAGE_SCHEMA)
    )
    assert (
        rows(extracted_df.select("text", "path"))
        == [(f"T\n{BODY}", "body>div:has(h1)")] * 6
    )


def test_empty_article_does_not_fall_back_to_surrounding_text():
    page = "<div>Hello</div><div class=story></div><div class=gap></div>"
    assert PageOutline(page).main_text(["body>div.story"]) == ("", "body>div.story")
    assert PageOutline(page).main_text(["body>div.gap"]) == ("Hello", "body>div")


def test_page_texts_query_returns_each_article(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir).drop("path"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            html_extraction.extract_main_text(
                create_literal_table(spark, [], PAGE_SCHEMA)
            )
        )
        == []
    )
