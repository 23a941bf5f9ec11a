"""Article extraction tests. All pages, including comments, ads and broken markup, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tests.support import table, collect_tuples
from wardcast.llm.main_text import extract_article
from wardcast.llm.queries import page_articles


def generate_paragraph(seed: int, num_words: int) -> str:
    return " ".join(generate_text(seed, num_words).split())


def render_each(template: str, texts: list[str]) -> str:
    return "".join(map(template.format, texts))


TITLE = "What the harbour heard"
PARAGRAPHS = [
    generate_paragraph(1, 70),
    "No.",
    generate_paragraph(2, 40),
    generate_paragraph(3, 90),
    "The end",
]
COMMENTS = [generate_paragraph(seed, 60) for seed in range(10, 16)]
LINKS = render_each(
    '<li><a href="/x">{}</a>', [generate_paragraph(seed, 8) for seed in range(20, 50)]
)
NOTICE = generate_paragraph(4, 25)
BODY = render_each("<p>{}</p>", PARAGRAPHS)

LAYOUTS = {
    "semantic tags": f"""<head><title>Site</title><script>let a = "<p>{NOTICE}</p>"</script></head>
        <header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1><p>By A. Writer, 3 May</p></header>{BODY}
        <footer>{NOTICE}</footer></article><section id=comments><h2>Comments</h2>
        {render_each("<article><p>{}</p></article>", COMMENTS)}</section></main>
        <aside><p>{NOTICE}</aside><form><p>{NOTICE}<button>Send</button></form>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookieBar"><p>{NOTICE}</div>
        <div class="page sidebar-left"><div class="text tag-ads"><h1>{TITLE}</h1>
        {render_each("<p>{}<div class='ad-slot'>Buy now, pay later.</div>", PARAGRAPHS)}</div>
        <div id="sidebar"><p>{NOTICE}</div></div><p style="display: none">{NOTICE}""",
    "names without meaning": f"""<div class=a1><ul>{LINKS}</ul></div><div class=a2><p>{NOTICE}</div>
        <div class=a3><h1>{TITLE}</h1><div class=a4>
        {render_each("<p>{}<div class=a5>Buy!</div>", PARAGRAPHS)}
        <ul>{LINKS}</ul></div><div class=a6><h3>6 voices</h3>
        {render_each("<div class=a7><b>Kim</b><p>{}</p></div>", COMMENTS)}</div></div>
        <div>{NOTICE}</div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><p>{NOTICE}</p></div>{render_each("<div><p>{}</p></div>", COMMENTS)}""",
    "sections without names": f"""<div><ul>{LINKS}</ul></div><div id=main><div><h1>{TITLE}</h1>
        {render_each("<section><p>{}</p></section>", PARAGRAPHS)}</div>
        <div><section><p>{NOTICE}</p></section><ul>{LINKS}</ul></div></div>""",
    "a table and line breaks": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>
        <font>{"<br><br>".join(PARAGRAPHS)}</font><td>{NOTICE}<tr><td>© Site, 2020.</table>""",
    "a box for each paragraph": f"""<div class=k><h1>{TITLE}</h1></div>
        <div class=m>{render_each("<div class=n>{}</div>", PARAGRAPHS)}</div>
        <div class=o>{NOTICE}</div>""",
    "a form around everything": f"<form><ul>{LINKS}</ul><div><h1>{TITLE}</h1>{BODY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == [TITLE, *PARAGRAPHS]


def test_keeps_short_blocks_within_article():
    page = f"""<div class=x><p>{PARAGRAPHS[0]}<h2>Part two</h2><ul><li>one<li>two</ul>
        <div class=y><pre>a = 1 <span class=comment># one</span></pre></div>
        <blockquote>Said so</blockquote><p>See <a href=/y>this</a>.</div><div>{NOTICE}</div>"""
    short_blocks = ["Part two", "one", "two", "a = 1 # one", "Said so", "See this."]
    assert extract_article(page).split("\n") == [PARAGRAPHS[0], *short_blocks]


def test_keeps_subheading_between_divs_and_drops_long_comment_section():
    comments_html = render_each(
        "<div class=c><p>{}</p><div>Kim</div></div>", COMMENTS * 5
    )
    page = f"""<div><ul>{LINKS}</ul></div><div class=a><div>{PARAGRAPHS[0]}</div><h2>More</h2>
        <div>{PARAGRAPHS[3]}</div></div><div class=b>{comments_html}</div>"""
    assert extract_article(page).split("\n") == [PARAGRAPHS[0], "More", PARAGRAPHS[3]]


def test_parses_entities_whitespace_and_malformed_html_like_a_browser():
    page = (
        "<p>\n Fish &amp;&#32;chips&nbsp;\tcost &lt;&euro;5 &#x1F600;<!-- <p>not this -->"
        '<P title="a > b"><b>un<i>clo</b>sed, 1 < 2</span></div><![odd[ x ]]><p>cut off<a hr'
    )
    assert extract_article(page) == "Fish & chips cost <€5 😀\nunclosed, 1 < 2\ncut off"
    assert extract_article(f"&#{'0' * 5_000}65;&#{'9' * 5_000};") == "A\ufffd"
    assert (
        extract_article("<p>R&D<!-- never closed <p>")
        == extract_article("R&D" + "<a " * 50_000)
        == "R&D"
    )


@given(
    st.lists(
        st.sampled_from([*"<>/!-[&#\"' xp", "div", "a href", "td", "svg", "h1", "<p>"])
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_article("".join(fragments))
    assert all(
        line == " ".join(line.split()) != "" for line in text.split("\n") if text
    )


@pytest.mark.parametrize("count", [7, 0])
def test_job_returns_one_row_per_page(spark, tmp_path, count):
    long_article = [generate_paragraph(seed, 30) for seed in range(3_000)]
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{NOTICE}</nav><ul>{LINKS}</ul>", ""),
        *[(3, "u", "Just 😀 text", "Just 😀 text")] * 2,
        (4, "u", render_each("<p>{}", long_article), "\n".join(long_article)),
        (5, "u", "<div>" * 20_000 + "Deep.", "Deep."),
    ][:count]
    pages = table(spark, "page_id long, url string, html string, text string", *cases)
    pages.withColumnRenamed("text", "n_chars").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert (
        collect_tuples(page_articles(spark, str(tmp_path)).orderBy("page_id"))
        == expected
    )
