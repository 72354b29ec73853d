from __future__ import annotations

import html
import re
import time

import pytest
from pyspark.sql.functions import lit

from tellerlake.llm.corpus import read_table
from tellerlake.llm.html_text import find_dense_ranges, extract_main_text, main_text
from tests.llm.support import generate_text, records, with_clashing_columns
from tests.support import create_df, shared_data_dir, collect_sorted_tuples

FIRST = generate_text(40, 1)
SECOND = generate_text(50, 2)
OTHER = generate_text(45, 3)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
MENU = "<ul>" + "<li><a href='/x'>Some section</a>" * 12 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{OTHER}</header><nav>{MENU}</nav><article>{BODY}</article><aside>{OTHER}</aside><footer>c</footer>",
        f"<div>{MENU}</div><div>We use cookies.</div><div>{BODY}</div><div><p>{OTHER}</p></div><div>(c) us</div>",
        f"<div class=a>{BODY}</div><div class=b>"
        + f"<div class=c><p>{OTHER}</p></div>" * 9
        + "</div>",
        f"<article>{BODY}<section id='readerComments'><article><p>{OTHER}</p></article></section></article>",
        f"<div><h1>Title</h1><p>{FIRST}<div class='ad-slot'>{OTHER}</div><p>Yes.<p>{SECOND}</div>",
        f"<form><div class='page with-sidebar'><div>{BODY}</div><div class=sidebar>{OTHER}</div></div></form>",
        f"<div class=sidebar-layout><main>{BODY}</main></div><footer>{OTHER * 9}</footer>",
        f"<article class='post tag-cookies has-comments'>{BODY}</article><div class=comments>{OTHER * 9}</div>",
        f"<table><tr><td>{MENU}<td>{BODY}<td><p>Weather: fine</table>",
        f"<div><div><h1>Title</h1></div><section><p>{FIRST}<p>Yes.</section><section><p>{SECOND}</section></div>",
        f"<title>x</title><script>a='<p>{OTHER}'</script><!-- <p>{OTHER} --><main>{BODY}<p hidden>no</main>",
        f"<DIV title='a > b'>Title<BR>{FIRST}<br/>Yes.<br>{SECOND}</DIV><form><p>{OTHER}</p></form>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == f"Title\n{FIRST}\nYes.\n{SECOND}"


@pytest.mark.parametrize(
    "around", ["<div class=story>{}</div>", "<main>{}</main>", "<body>{}</body>"]
)
@pytest.mark.parametrize(
    "names", [(" class=intro", " class=text", " class=more"), ("", "", "")]
)
def test_extracts_full_article_split_across_containers(around, names):
    long_text = generate_text(800, "body")
    sections = [
        f"<h1>Title</h1><p>{FIRST}</p>",
        f"<p>{long_text}</p>",
        f"<p>{SECOND}</p>",
    ]
    intro, body, ending = (
        f"<div{class_attr}>{section}</div>"
        for class_attr, section in zip(names, sections)
    )
    page = around.format(f"{intro}{body}<div class=break><h2>Later</h2></div>{ending}")
    assert main_text(page) == f"Title\n{FIRST}\n{long_text}\nLater\n{SECOND}"
    assert (
        main_text(page.replace("<h1>Title</h1>", ""))
        == f"{FIRST}\n{long_text}\nLater\n{SECOND}"
    )


@pytest.mark.parametrize(
    ("around", "rest"),
    [
        ("<div>{}</div>", [OTHER]),
        ("{}", [OTHER, "The end."]),
        ("{}", [generate_text(800, "body")]),
    ],
)
def test_keeps_content_after_long_intro(around, rest):
    page = around.format(
        f"<div class=intro>{BODY}</div><div class=text><p>{'<p>'.join(rest)}</div>"
    )
    assert main_text(page).split("\n") == ["Title", FIRST, "Yes.", SECOND, *rest]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = (
        "<p> a &amp;lt;\n\t b<b>c</b> &lt;p&gt; 1 < 2 <a href=x>&#233;</a> &#"
        + "9" * 5000
        + ";</p>"
    )
    assert main_text(page) == "a &lt; bc <p> 1 < 2 é �"


def test_dense_range_spans_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 5, 80, 0, 70, 0, 0, 0, 30]
    assert list(find_dense_ranges(lengths, window=3, surge=120)) == [(4, 10)]


def test_text_density_alone_separates_article_from_menu_and_footer():
    page = f"<body><div>Home | News</div><div>{FIRST}</div><div>(c) us</div></body>"
    assert main_text(page) == FIRST
    assert main_text(page, dive=0) == f"Home | News\n{FIRST}\n(c) us"
    assert main_text(page.replace("body>", "main>")) == FIRST


def test_dense_range_can_end_at_nonzero_density():
    assert list(
        find_dense_ranges([11, 0, 0, 300, 4, 4, 4, 4, 0, 0, 6], window=3, surge=120)
    ) == [(2, 8)]


@pytest.mark.parametrize(
    "page",
    [
        f"<div><p>{FIRST}</p><table><tr><td>1<td>2</table></div>",
        f"<table><tr><td>{FIRST}<td>1<tr><td>2</table>",
        f"<article><div>{FIRST}</div><div>1</div><div>2</div></article>",
        f"<section><p>{FIRST}</section><section><p>1<p>2</section>",
    ],
)
def test_keeps_short_trailing_blocks_after_density_drop(page):
    assert main_text(f"{page}<div>(c) us</div>") == f"{FIRST}\n1\n2"


@pytest.mark.parametrize("opening", [[], [FIRST]])
def test_extracts_full_text_from_short_blocks(opening):
    lines = [*opening, *(generate_text(2 + i % 4, i) for i in range(20))]
    assert main_text(
        "<div>" + "".join(f"<div>{line}</div>" for line in lines) + "</div>"
    ) == "\n".join(lines)


@pytest.mark.parametrize(
    "piece", ["<", "<a b='", "<div>x", "<!--", "<script>", "<b>x<p>", '<a b="c']
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 20_000)
    assert time.process_time() - start_time < 20


def test_extracts_exact_article_text_from_sample_pages(spark):
    for row in records(
        extract_main_text(read_table(spark, shared_data_dir("sf0.1"), "pages"))
    ):
        blocks = re.split(
            r"<[^>]+>", re.search(r"<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        assert row["text"] == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>only</nav>"),
        (None, "<p>a"),
        (4, "b"),
        (4, "b"),
        (5, f"<p>{long_text}"),
    ]
    pages = with_clashing_columns(
        create_df(spark, "page_id long, html string", rows)
    ).withColumn("text", lit(1))
    expected = [
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "b"),
        (4, "b"),
        (5, long_text),
    ]
    assert (
        collect_sorted_tuples(extract_main_text(pages), "page_id", "text") == expected
    )
    assert extract_main_text(pages.limit(0)).count() == 0
