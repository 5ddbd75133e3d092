import html
import re
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from horma.llm.dom import parse_page
from horma.llm.extraction import decode, extract_main_text, iter_main_texts
from horma.llm.extractor_training import (
    fit_corpus_extractor,
    fit_extractor,
    general_extractor,
)
from horma.llm.page_layouts import generate_labeled_pages
from horma.llm.queries import page_texts
from tests.llm.corpus import generate_text, stored, with_extra_columns
from tests.support import make_df, values

FIRST, SECOND, OTHER = (generate_text(seed, 60) + "." for seed in range(3))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id=comments><h2>Replies</h2><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>&copy; Site</footer>""",
    "named": f"""<div class="cookie-banner"><p>{OTHER}</p></div><div id="menu">{LINKS}</div>
        <div class="wrap has-sidebar"><div class="postBody">{BODY}</div>
        <div class="sidebar"><p>{OTHER}</p></div></div>
        <div class="comment-list"><p>{OTHER} {OTHER} {OTHER}</p></div>""",
    "unnamed": f"<div class=a>{LINKS}</div><div class=b>{BODY}</div><div class=c>&copy; Site</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>&copy; Site</table>",
    "interrupted": f"""<article><h1>Title</h1><p>{FIRST}</p><div class="ad-slot">{OTHER}</div>
        <form><p>Get our letters</p><input><button>Send</button></form><p>{SECOND}</p></article>""",
    "inside a form": f"<form><nav>{LINKS}</nav><div id=content>{BODY}</div></form>",
    "boxed paragraphs": f"""<div id=menu>{LINKS}</div><div><h1><a href="/">Title</a></h1>
        <div><p>{FIRST}</p></div><div><p>{SECOND}</p></div></div><div id=footer>{OTHER}</div>""",
    "unnamed comments": f"""<nav>{LINKS}</nav><main><article>{BODY}</article>
        <div><h3>Replies</h3><div><b>Ana</b><p>{OTHER}</p></div></div></main>""",
    "bare": BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(layout):
    assert [*iter_main_texts([LAYOUTS[layout]], general_extractor())] == [
        f"Title\n\n{FIRST}\n\n{SECOND}"
    ]


def test_extracts_articles_from_stored_pages(spark, medium_chain):
    expected = []
    for page in stored(medium_chain, "pages"):
        blocks = re.split(
            "<p>|</p>|</h1>", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(page_texts(spark, medium_chain)) == expected


def test_extracts_exact_text_despite_misleading_markup(spark, medium_chain, tmp_path):
    chapter = f"<h2>More</h2><p>{OTHER}</p>"
    snippets = {
        **dict.fromkeys(["<svg class='i'/>", "<svg/>", '<iframe src="x"/>'], []),
        f"<section id='binary-search'>{chapter}</section>": ["More", OTHER],
        f"<section id='legal-history'>{chapter}</section>": ["More", OTHER],
        f"<div class='section' id='market-share'>{chapter}</div>": ["More", OTHER],
        "<h2 id='social-impact'>Social impact</h2>": ["Social impact"],
        "<pre><span class='comment'># a note</span></pre>": ["# a note"],
        "<p>Posted on <relative-time>May 1</relative-time> by Ana</p>": [
            "Posted on May 1 by Ana"
        ],
        f"<div class='brand-newsletter'><p>{generate_text(5, 12)}</p></div>": [],
    }
    template = f"<nav>{LINKS}</nav>{{}}<aside><p>{OTHER}</p></aside><footer>&copy; Site</footer>"
    cases = {
        template.format(
            f"<article><h1>Title</h1><p>{FIRST}</p>{snippet}<p>{SECOND}</p></article>"
        ): ("\n\n".join(["Title", FIRST, *blocks, SECOND]))
        for snippet, blocks in snippets.items()
    } | {template.format(""): ""}
    case_pages = make_df(
        spark, "page_id long, url string, html string", *[(-1, p, p) for p in cases]
    )
    pages = spark.read.parquet(f"{medium_chain}/pages.parquet").unionByName(case_pages)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert (
        dict(values(page_texts(spark, str(tmp_path)).where("page_id < 0"), "url text"))
        == cases
    )
    assert [*iter_main_texts(cases, general_extractor())] == [*cases.values()]


def test_accuracy_on_held_out_layouts():
    pages = generate_labeled_pages(300, seed=1)
    expected = [
        "\n\n".join(node.text for node in parse_page(page) if node.is_marked)
        for page in pages
    ]
    assert (
        fmean(
            a == b
            for a, b in zip(iter_main_texts(pages, general_extractor()), expected)
        )
        >= 0.88
    )


def test_handles_empty_malformed_and_large_pages(spark):
    malformed = """<title>No</title>
        <article><P title="a>b">x &lt;b&gt; &amp;amp;&nbsp;\n <i>y</b>z<br>1 < 2
        <script>"</p>"</script><!-- <p>no --><span hidden>no</span><p>last <a href="""
    cases = {
        None: "",
        "": "",
        "<p> </p>": "",
        malformed: "x <b> &amp; yz 1 < 2\n\nlast",
    }
    cases[f"<article>{f'<p>{FIRST}' * 5000}"] = "\n\n".join([FIRST] * 5000)
    cases["<div>" * 5000 + f"<article><p>{FIRST}"] = FIRST
    pages = with_extra_columns(make_df(spark, "html string", *[*cases] * 2), "text")
    assert (
        values(extract_main_text(pages, general_extractor()), "text")
        == [*cases.values()] * 2
    )
    assert extract_main_text(
        make_df(spark, "html string"), general_extractor()
    ).isEmpty()


def test_extractor_learns_site_layout_from_labeled_pages(spark):
    template = "<article><p>{}</p></article><aside {}><p>{}</p></aside>"
    labeled = [
        template.format(generate_text(n), "data-main", generate_text(-n, 5 + n))
        for n in range(40)
    ]
    extractor = fit_extractor(make_df(spark, "html string", None, *labeled))
    assert [*iter_main_texts([template.format(FIRST, "", "wanted")], extractor)] == [
        "wanted"
    ]


def test_extractor_trains_on_large_page(spark):
    section = f"<div><article><p>{FIRST}</p></article><aside {{0}}><p>{OTHER}</p></aside></div>"
    page = section * 1000
    assert len(page) > 2**19
    extractor = fit_extractor(
        make_df(spark, "html string", page.format("data-main")), max_nodes=3000
    )
    assert [*iter_main_texts([page.format("")], extractor)] == [
        "\n\n".join([OTHER] * 1000)
    ]


def test_corpus_extractor_generalizes_to_pages_without_semantic_tags(spark):
    def make_page(seed: int, main_tag: str, side_tag: str) -> str:
        boilerplate = "".join(
            f"<p>{generate_text(-seed - n, 80)}.</p>" for n in range(3)
        )
        return f"<{main_tag}><p>{generate_text(seed, 12)}</p></{main_tag}><{side_tag}>{boilerplate}</{side_tag}>"

    semantic_pages = [make_page(n, "article", "footer") for n in range(60)]
    pages = with_extra_columns(
        make_df(spark, "html string", None, "", *semantic_pages * 2), "label features"
    )
    div_pages = [make_page(n, "div", "div") for n in range(100, 120)]
    expected = [generate_text(n, 12) for n in range(100, 120)]
    assert [*iter_main_texts(div_pages, fit_corpus_extractor(pages))] == expected
    assert [*iter_main_texts(div_pages, general_extractor())] != expected


@pytest.mark.parametrize("names", [[], ["semantic", "interrupted", "named"]])
def test_corpus_extractor_equals_general_extractor_without_unambiguous_articles(
    spark, names
):
    extractor = fit_corpus_extractor(
        make_df(spark, "html string", *map(LAYOUTS.get, names)), layouts=30
    )
    assert [[*tree.values] for tree in extractor] == [
        [*t.values] for t in general_extractor(30)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> </div> <div> <a> </a> x &#9; < <svg> <br>".split()
        )
    )
)
def test_arbitrary_markup_parses_to_tree_with_text_in_every_leaf(fragments):
    nodes = parse_page("".join(fragments))
    for index, node in enumerate(nodes):
        assert bool(node.text) == (node.end == index + 1)
        assert node.parent <= index < node.end <= nodes[node.parent].end


def test_decode_finds_highest_scoring_consistent_labeling():
    nodes = parse_page("<div><p>a</p><p>b</p></div><p>c</p>d")

    def is_consistent(labels: tuple[bool, ...]) -> bool:
        parents = {node.parent for node, keep in zip(nodes[1:], labels[1:]) if keep}
        return parents == {
            n for n, node in enumerate(nodes) if labels[n] and not node.text
        }

    labelings = list(filter(is_consistent, product([False, True], repeat=len(nodes))))
    for logits in np.random.default_rng(0).standard_normal((200, len(nodes))):
        assert tuple(decode(nodes, logits.tolist())) == max(
            labelings, key=lambda labels: logits @ labels
        )
