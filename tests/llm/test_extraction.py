"""Tests for wrapper inference and article extraction. All sites and pages are synthetic."""

import html
import random
import re

import pytest

from matinee.llm import extraction, queries
from matinee.llm.articles import extract_article_blocks
from matinee.llm.markup import tokenize
from matinee.llm.wrappers import MAX_PARTS, generalize, build_page_wrapper, prune
from tests.llm.support import read_input_rows, prose, with_clashing_columns
from tests.support import assert_same_rows, data_folder, create_df, collect_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# In each layout, only the headline and the paragraphs belong to the article.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{links}</nav><main><article><header>{headline}"
    "<p>{short}</p></header>{paragraphs}<aside>{short}</aside><footer>{short}</footer></article>"
    '<section id="comments">{comments}</section></main><footer>{short}</footer>',
    "named": '<div class="page has-sidebar"><div id="topMenu">{links}</div><div class="cookie-bar">'
    '{short}</div><div class="post">{headline}<div class="ad-slot">{short}</div><div class="text">'
    '{paragraphs}</div></div><div class="sidebar">{short}</div></div>',
    "unnamed": "<div><ul>{links}</ul></div><div>{notice}</div><div>{headline}{paragraphs}"
    "<div>Share this story</div></div><div>{short}</div>",
    "obfuscated": '<div class="xq">{links}</div><div class="zk"><div class="pw">{headline}'
    '{paragraphs}</div><div class="vb"><h3>What readers say</h3>{comments}</div></div>'
    '<div class="jm">{notice}</div>',
    "table": "<table><tr><td>{notice}<tr><td><ul>{links}</ul><td>{headline}{paragraphs}"
    "<td>{short}</table>",
    "one form": "<form><div>{links}</div><article>{headline}{paragraphs}<form><p>{short}</form>"
    "</article></form>",
    "comments inside": "<p>{short}</p><article>{headline}{paragraphs}<section><h2>Replies</h2>"
    "{comments}</section><div><h2>Read on</h2><ul>{links}</ul></div></article>",
    "flat": "<ul>{links}</ul>{headline}{paragraphs}<div>{notice}</div>",
    "headline apart": '<div class="top">{links}</div><div class="title">{headline}</div>'
    '<div class="body">{paragraphs}</div><div class="bottom">{short}</div>',
    "boxed headline": '<main><header><div class="wrap"><hgroup>{headline}</hgroup></div>'
    "<p>{short}</header><div>{paragraphs}</div></main>",
    "linked headline": '<h1><a href="/">Site</a></h1><div class="q"><a href="/this">{headline}</a>'
    '<div class="t">{paragraphs}</div></div>',
    "numbered classes": '<div class="c1">{links}</div><div class="c2">{short}</div>'
    '<div class="c3">{headline}{paragraphs}</div><div class="c4">{short}</div>',
    "varying classes": '<div class="post tag-social {topic}">{headline}<div class="text">'
    "{paragraphs}</div><div>Share this story</div></div>",
    "describing classes": '<article>{headline}<div class="body share-enabled">{paragraphs}</div>',
    "joined names": '<article>{headline}<div class="adbox">{short}</div>{paragraphs}'
    '<div class="commentlist"><p>{short}</div></article>',
    "inline adverts": '<article>{headline}{paragraphs}<span class="ad"><span>Ad</span> {short}'
    '</span><span style="display: none">{short}</span></article>',
    "counted comments": "<article>{headline}{paragraphs}<section><h2>{number} replies</h2>"
    "{comments}</section></article>",
    "untitled comments": '<div class="m">{headline}{paragraphs}<ol><li><p>{short}</p>'
    '<a href="#">Reply</a><li><p>{short}</p><a href="#">Reply</a></ol></div>',
}


def make_synthetic_page(layout, rng):
    headline, *paragraphs = [
        prose(rng, 5),
        *(prose(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 5))),
    ]
    comment_template = '<div class="c"><div class="u">{}</div><p>{}</p></div>'
    page = LAYOUTS[layout].format(
        headline=f"<h1>{headline}</h1>",
        paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="".join(
            f'<li><a href="/">{prose(rng, 4)}</a>' for _ in range(rng.randint(3, 30))
        ),
        comments="".join(
            comment_template.format(prose(rng, 1), prose(rng, 40))
            for _ in range(rng.randrange(9))
        ),
        short=prose(rng, 8),
        topic=rng.choice(["art", "film", "music", "travel"]),
        number=rng.randrange(99),
        notice="By reading on you agree to our terms. " * 30,
    )
    return page, "\n".join([headline, *paragraphs])


def get_wrapper(*pages):
    wrapper, *other_wrappers = (build_page_wrapper(tokenize(page)) for page in pages)
    for other_wrapper in other_wrappers:
        generalize(wrapper, other_wrapper)
    return wrapper


def alone(page):
    return extract_article_blocks(get_wrapper(page), None)


def test_mismatches_generalize_to_text_slots_optionals_and_repetitions():
    wrapper = get_wrapper(
        "<h1>One</h1><dl><dt>a<dd>b</dl><footer>Same</footer>",
        "<h1>Two</h1><aside>New</aside><dl><dt>c<dd>d<dd>e<dt>f<dd>g</dl><footer>Same</footer>",
    )
    assert wrapper.expression() == (
        "<h1>#text</h1>(<aside>#fixed</aside>)?<dl>(<dt>#text</dt>(<dd>#text</dd>)+)+</dl>"
        "<footer>#fixed</footer>"
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a <B>b</b>c\n\t d&nbsp;&amp;lt; &#233;&#x1F600;<BR>e<p>f",
            ["a bc d &lt; é😀", "e", "f"],
        ),
        (
            '<script>x="</p><p>no"</script><p title="a>b">1 < 2<!-- <p>no --><style>no</style>!',
            ["1 < 2!"],
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><p hidden>no</p><p>c</div></span>",
            ["T", "a", "b", "c"],
        ),
        (
            "<article><h2>a</h2><p>b<p>b<h2>c</h2><p>d</article>",
            ["a", "b", "b", "c", "d"],
        ),
        ("<nav>no</nav><article></article><footer>no</footer>", []),
        ("plain text &#" + "9" * 5000 + "; <a href='cut off", ["plain text �"]),
        ("<div>" * 5000 + "deep<p>down", ["deep", "down"]),
    ],
)
def test_handles_malformed_and_edge_case_markup(page, blocks):
    assert alone(page) == blocks


@pytest.mark.parametrize("n_unclosed", [99, 100, 5000])
@pytest.mark.parametrize(
    "box",
    [
        "<nav>no</nav><aside><p>no</aside><footer>no</footer>",
        '<div class="ad"><div>no</div>no</div><section id="comments"><p>no</section>',
        "<aside>" + "<div>no" * 500 + "</aside>",
        '<div class="comment">no' * 2000 + "no</div>" * 2000,
    ],
    ids=["tags", "names", "tall", "nested"],
)
def test_removes_boilerplate_at_any_nesting_depth(n_unclosed, box):
    page = "<div>" * n_unclosed + f"<h1>Title</h1><p>First</p>{box}<p>Last</p>"
    assert alone(page) == ["Title", "First", "Last"]


@pytest.mark.parametrize(
    "body",
    [
        "<div>{}</div><div>{}</div><div>{}</div><div>{}</div>",
        "<p>{}<ul><li>{}<p>{}<li>{}<p>{}</ul>",
        "<p>{}<table><tr><td>{}<td>{}<tr><td>{}<td>{}</table>",
        '<div class="s"><h2>{}</h2><p>{}</div><div class="s"><h2>{}</h2><p>{}</div>',
        '<p>{}</p><div class="faq"><div>{}</div><p>{}</div><div class="faq"><div>{}</div><p>{}',
        '<pre><span class="comment">{}</span></pre><p><span class="ad"/>{}<span hidden>no<p>{}',
    ],
)
def test_preserves_article_lists_tables_and_sections(body):
    rng = random.Random(2)
    template = (
        f'<div><a href="/">Home</a></div><div class="k"><h1>{{}}</h1>{body}</div>'
    )
    articles = [[prose(rng, 12) for _ in range(template.count("{}"))] for _ in range(6)]
    pages = [template.format(*blocks) for blocks in articles]
    wrapper = get_wrapper(*pages)
    assert [
        extract_article_blocks(get_wrapper(page), wrapper) for page in pages
    ] == articles


def test_extracts_blocks_pruned_from_wrapper():
    class_names = (
        "".join(chr(97 + int(digit)) for digit in str(i)) + "z"
        for i in range(MAX_PARTS)
    )
    page = "<article>" + "".join(
        f'<p class="{name}">{i}</p>' for i, name in enumerate(class_names)
    )
    wrapper = get_wrapper(page)
    prune(wrapper)
    assert len(list(wrapper.walk())) == MAX_PARTS
    assert extract_article_blocks(get_wrapper(page), wrapper) == [
        str(i) for i in range(MAX_PARTS)
    ]


def make_unique_class_paragraphs(blocks):
    """Render each text block as a paragraph with a unique CSS class."""
    class_names = (
        "".join(chr(97 + int(digit)) for digit in str(i)) + "z"
        for i in range(len(blocks))
    )
    return "".join(
        f'<p class="{name}">{block}</p>' for name, block in zip(class_names, blocks)
    )


@pytest.mark.parametrize("n_tasks", [1, 4])
def test_removes_template_text_regardless_of_wrapper_size(spark, n_tasks):
    rng = random.Random(3)
    numbers = [str(i) for i in range(MAX_PARTS)]
    cases = []
    for i, layout in enumerate(LAYOUTS):
        url = f"https://site{i}.example/"
        cases += [(url, make_unique_class_paragraphs(numbers), "\n".join(numbers))]
        cases += [(url, *make_synthetic_page(layout, rng)) for _ in range(25)]
    cases += [
        (
            "https://wordy.example/",
            f"<article><p>Day {day}</p>{make_unique_class_paragraphs(numbers)}",
            f"Day {day}",
        )
        for day in range(4)
    ]
    rows = [(i, url, page) for i, (url, page, _) in enumerate(cases)]
    pages_df = (
        create_df(spark, rows, PAGE_SCHEMA)
        .repartition(n_tasks)
        .sortWithinPartitions("page_id")
    )
    expected = [(i, url, text) for i, (url, _, text) in enumerate(cases)]
    assert_same_rows(collect_rows(extraction.extract_text(pages_df)), expected)


@pytest.mark.parametrize("n_parts", [10, MAX_PARTS])
def test_removes_template_text_regardless_of_sibling_position_and_wrapper_size(
    spark, n_parts
):
    rng = random.Random(4)
    cases = []
    for page_index in range(20):
        body = (
            "<h1>{}</h1><p>{}</p>"
            + "<h2>{}</h2><p>{}</p>" * (page_index % 2)
            + "<h3>{}</h3>"
        )
        blocks = [prose(rng, 12) for _ in range(body.count("{}"))]
        cases.append(
            (f"<article>{body.format(*blocks)}<p>Thanks for reading</p>", blocks)
        )
    for word in ("one", "two"):
        blocks = [f"{word} {i}" for i in range(n_parts)]
        cases.append((make_unique_class_paragraphs(blocks), blocks))
    rows = [(i, "https://site.example/", page) for i, (page, _) in enumerate(cases)]
    actual = collect_rows(
        extraction.extract_text(create_df(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert_same_rows(
        actual, [(i, "\n".join(blocks)) for i, (_, blocks) in enumerate(cases)]
    )


def test_wrapper_inference_is_independent_of_partitioning(spark):
    rng = random.Random(5)
    layouts = enumerate(list(LAYOUTS) * 6)
    rows = [
        (i, "https://site.example/", make_synthetic_page(layout, rng)[0])
        for i, layout in layouts
    ]
    pages_df = create_df(spark, rows, PAGE_SCHEMA)
    expected, actual = (
        collect_rows(extraction.infer_wrappers(pages_df.repartition(n))) for n in (1, 5)
    )
    assert expected == actual


@pytest.mark.parametrize("broadcast_bytes", [0, extraction.BROADCAST_BYTES])
def test_extracts_articles_from_all_layouts_and_edge_case_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(extraction, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    hosts = [
        (f"https://{name[:3]}{len(name)}.example/", name)
        for name in LAYOUTS
        for _ in range(25)
    ]
    hosts += [
        ("http://user@MIXED.example:80/", name) for name in ("semantic", "named") * 9
    ]
    cases = [(url, *make_synthetic_page(layout, rng)) for url, layout in hosts]
    cases += [("https://copies.example/", *make_synthetic_page("named", rng))] * 5
    cases += [
        (
            "https://daily.example/",
            f"<article><h1>News</h1><p>Day {day}",
            f"News\nDay {day}",
        )
        for day in range(5)
    ]
    long_text = [prose(rng, 50) for _ in range(8000)]
    cases += [
        (hosts[0][0], f"<article><p>{'<p>'.join(long_text)}", "\n".join(long_text))
    ]
    cases += [
        (hosts[0][0], None, ""),
        (hosts[0][0], "", ""),
        (None, "<p>No url", "No url"),
    ]
    rows = [(i or None, url, page) for i, (url, page, _) in enumerate(cases)]
    pages_df = with_clashing_columns(
        create_df(spark, rows, PAGE_SCHEMA).repartition(4), "host", "wrapper", "text"
    )
    expected = [(i or None, url, text) for i, (url, _, text) in enumerate(cases)]
    assert_same_rows(collect_rows(extraction.extract_text(pages_df)), expected)


def test_page_texts_job_extracts_article_element_from_realistic_pages(spark):
    def extract_article(page):
        fragments = re.split(
            r"</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
            for fragment in fragments
        )
        return "\n".join(filter(None, blocks))

    pages = read_input_rows("sf0.1", "pages", "page_id", "url", "html")
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in pages
    ]
    assert_same_rows(
        collect_rows(queries.page_texts(spark, data_folder("sf0.1"))), expected
    )
