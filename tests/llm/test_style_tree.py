"""Test main text extraction on synthetic sites with known article text."""

import html
import math
import random
import re
from collections import Counter

import pytest

from termloom.llm.html_blocks import parse_page
from termloom.llm.style_tree import (
    extract_main_text,
    main_texts,
    outline_pages,
    build_site_style_tree,
    summarize_outlines,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import prose, with_colliding_columns
from tests.samples import read_rows


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;<P>&lt;p&gt; &amp;amp; &#x4e2d;",
            ["a bc d", "<p> &amp; 中"],
        ),
        ("<p><b>one<br><p>two</b> three</p>", ["one", "two three"]),
        (
            "<head><title>t</title><style>p{}</style></head><script>'</p><p>x'</SCRIPT >a<!-- <p>b -->c",
            ["ac"],
        ),
        ('<div title="a > b" data-x=\'"\'>1 < 2</div>', ["1 < 2"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            list("abcdefg"),
        ),
        (
            "a<span hidden>b</span><span style='display: none'><div>c</div></span>d<svg/>e<button>f</button>",
            ["ade"],
        ),
        ("</div></b>a<!-- never closed <p>b", ["a"]),
        ("a<div class='never closed", ["a"]),
    ],
)
def test_parses_blocks_from_malformed_markup(markup, blocks):
    assert [block.text for block in parse_page(markup)[1]] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</b>", "<a href=x><p>", "<", '<a b="', "<!--", "<script "],
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert parse_page("text" + piece * 100_000)[1][0].text.startswith("text")


def make_article(rng):
    lines = [prose(rng, 5), *(prose(rng, 25) for _ in range(rng.randint(1, 4)))]
    return f"<h2>{lines[0]}</h2>" + "".join(
        f"<p>{line}</p>" for line in lines[1:]
    ), "\n".join(lines)


def extract_text_by_page(pages_df):
    return dict(collect_rows(extract_main_text(pages_df).select("page_id", "text")))


def test_detects_template_by_entropy_without_semantic_markup(pages_of, either_join):
    rng = random.Random(1)
    header, sidebar, footer, notice = (
        prose(rng, n_words) for n_words in (10, 300, 20, 8)
    )
    ads = [prose(rng, 15) for _ in range(3)]
    duplicate_article = make_article(rng)
    articles = [make_article(rng) for _ in range(40)] + [duplicate_article] * 200

    def render_page(body, ad):
        columns = f"<div>{body}<p>{notice}</p></div><div>{sidebar}</div>"
        return f"<div>{header}</div><div class=x>{columns}</div><div id=y7>{ad}</div>{footer}"

    rows = [
        (n, f"http://one.example/{n}", render_page(body, ads[n % 3]))
        for n, (body, _) in enumerate(articles)
    ]
    # The same text can be boilerplate on one host and main content on another.
    rows.append((-1, "http://two.example/", f"<div>{header}</div>"))
    assert extract_text_by_page(pages_of(rows)) == {
        -1: header,
        **{n: text for n, (_, text) in enumerate(articles)},
    }


def test_detects_non_repeating_boilerplate_by_markup(pages_of):
    rng = random.Random(2)
    templates = [
        "<header>@</header><nav>@</nav><article>{}<footer>@</footer></article><div>@</div><aside>@</aside>",
        "<div class=with-sidebar><div class=post>{}<div class=ad-slot>@</div></div><div id=sidebar><p>@</div></div>",
        "<form><main>{}<section id='comments'><article><p>@</p></article></section></main><div>@</div></form>",
        "<div><a href=/a>@</a> | <a href=/b>@</a></div><div>{}<form>@</form></div><div role=contentinfo>@</div>",
    ]
    rows, expected = [], {}
    for n in range(12):
        body, expected[n] = make_article(rng)
        markup = re.sub("@", lambda _: prose(rng, 20), templates[n % 4]).format(body)
        rows.append((n, f"http://{n if n < 4 else 'shared'}.example/", markup))
    assert extract_text_by_page(pages_of(rows)) == expected


def test_preserves_article_header_lists_and_recurring_lines(pages_of):
    def render_page(n):
        body = f"<p>Intro</p><p>Text {n} with <a href=x>a link</a> in it</p><ul><li>One<li>Item {n}</ul>"
        return f"<nav>Home</nav><article><header><h1><a href=x>Title {n}</a></h1></header>{body}</article>"

    expected = {
        n: f"Title {n}\nIntro\nText {n} with a link in it\nOne\nItem {n}"
        for n in range(6)
    }
    assert (
        extract_text_by_page(
            pages_of([(n, "http://a/", render_page(n)) for n in range(6)])
        )
        == expected
    )


# Article placeholders: + is a paragraph and ^ is a heading. Boilerplate placeholders: ? is text unique to each page,
# = is static text, % is one of five ads and ~ is a name. Bracketed sections repeat one to four times.
SITE_TEMPLATES = {
    "misleading class": "<div>=</div><h1>^</h1><div class='post-body comments-open'>[<p>+</p>]</div><div>=</div>",
    "misleading ids": "<article><h1>^</h1>[<p>+]<h2 id=social-impact>^</h2><section id=related-work><p>+</section>",
    "misleading id, no article": "<div class=a><h1>^</h1>[<p>+]<section id=related-work><h2>^</h2><p>+</section></div>",
    "linked lead": "<nav>=</nav><article><h1>^</h1><p class=lead><a href=x>+</a></p>[<p>+</p>]</article>",
    "notice in the article": "<article><h1>^</h1><p>=</p>[<p>+</p>]<p>=</p></article>",
    "signed comments": "<h1>^</h1><div>[<p>+]</div><div class=kommentare>[<div class=k><b>~</b><p>?</div>]</div>",
    "bare comments": "<div class=a><h1>^</h1>[<p>+]</div><div class=kommentare><h3>=</h3>[<div class=k>?</div>]</div>",
    "comments in the article": "<article><h1>^</h1>[<p>+]<div class=avis>[<div><i>~</i> ? ? ?</div>]</div></article>",
    "comments as a list": "<div><h2>^</h2>[<p>+]<ol>[<li class=k><cite>~</cite><p>?</li>]</ol></div>",
    "rotating adverts": "<article><h1>^</h1><p>+</p><div class=werbung>%</div>[<p>+</p>]</article>",
    "ever new adverts": "<div class=werbung>?</div><div class=a><h1>^</h1>[<p>+<p>+]</div><div class=reklame>?</div>",
    "fifth of eight": "<div>=</div>" * 4
    + "<div><h2>^</h2>[<p>+</p>]</div>"
    + "<div>=</div>" * 3,
    "shifting siblings": "[<div><p>=</div>]<div><p>=</div><div>[<p>+</p>]</div><div><p>=</div><div><p>=</div>",
    "article called furniture": "<div>=</div><header><h1>^</h1></header><div class=sidebar>[<p>+<p>+]</div>",
    "template called article": "<article><h1>=</h1><p>=<p>=</article><div class=a><h2>^</h2>[<p>+]</div>",
    "article of like siblings": "<div>=</div><h1>^</h1><p>+</p><div class=a><div class=p>+</div>[<div class=p>+</div>]",
    "article in two parts": "<div class=a><h1>^</h1>[<p>+]</div><div>%</div><div class=b>[<p>+]</div><p>=",
    "article in sections": "<div class=a><h1>^</h1>[<section><h2>^</h2><p>+<p>+</section>]</div><aside>? ?</aside>",
}


@pytest.fixture(scope="module")
def extracted_sites(spark):
    """Return (extracted, expected) text pairs for 30 generated pages per site in `SITE_TEMPLATES`."""
    rng, rows, articles = random.Random(4), [], []
    ads = [prose(rng, 15) for _ in range(5)]

    def fill_placeholder(match):
        text = (
            rng.choice(ads)
            if match[0] == "%"
            else prose(rng, {"^": 5, "~": 2}.get(match[0], 25))
        )
        articles[-1] += [text] if match[0] in "+^" else []
        return text

    for site_idx, template in enumerate(SITE_TEMPLATES.values()):
        template = re.sub("(?<=>)=", lambda _: prose(rng, 30), template)
        for _ in range(30):
            articles.append([])
            expanded = re.sub(
                r"\[(.*?)\]", lambda match: match[1] * rng.randint(1, 4), template
            )
            rows.append(
                (
                    len(rows),
                    f"http://site{site_idx}.example/",
                    re.sub("[+^?%~]", fill_placeholder, expanded),
                )
            )
    extracted = extract_text_by_page(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )
    pairs = [
        (extracted[page_id], "\n".join(lines)) for page_id, lines in enumerate(articles)
    ]
    return {
        name: pairs[30 * site_idx : 30 * site_idx + 30]
        for site_idx, name in enumerate(SITE_TEMPLATES)
    }


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_site_statistics_resolve_ambiguous_or_misleading_markup(extracted_sites, site):
    actual, expected = zip(*extracted_sites[site])
    assert actual == expected


def test_preserves_shared_subheadings_and_near_duplicate_articles(pages_of):
    rng = random.Random(5)
    recipes = [[prose(rng, 20), "Ingredients", prose(rng, 20)] for _ in range(30)]
    shared = [prose(rng, 20) for _ in range(12)]
    versions = [[*shared, prose(rng, 5)] for _ in range(30)]
    rows = [
        (n, "http://a/", "<div><p>{}<h2>{}</h2><p>{}</div>".format(*lines))
        for n, lines in enumerate(recipes)
    ]
    rows += [
        (n, "http://b/", f"<div>Home</div><div><p>{'<p>'.join(lines)}</div>")
        for n, lines in enumerate(versions, 30)
    ]
    assert extract_text_by_page(pages_of(rows)) == dict(
        enumerate(map("\n".join, recipes + versions))
    )


def test_importance_scores_match_reference_entropy(pages_of, either_join):
    rng = random.Random(6)
    pools = {
        name: [prose(rng, rng.randint(2, 9)) for _ in range(size)]
        for name, size in zip("abcd", (1, 4, 30, 900))
    }
    pages = [
        {
            name: [
                (rng.choice(["p", "p", "pre"]), rng.choice(pool))
                for _ in range(rng.randint(1, 3))
            ]
            for name, pool in pools.items()
            if rng.random() < 0.8
        }
        | {"own": [("p", f"page {n}")]}
        for n in range(25)
    ]

    def expected_importance(name):
        nodes = [page[name] for page in pages if name in page]
        style_counts = Counter(
            tuple(tag for tag, _ in blocks) for blocks in nodes
        ).values()
        presentation = -sum(
            count / len(nodes) * math.log(count / len(nodes), len(nodes))
            for count in style_counts
        )
        doc_freq = Counter(
            text for blocks in nodes for text in {text for _, text in blocks}
        )
        texts = [text for blocks in nodes for _, text in blocks]
        content = 1 - sum(
            len(text) * math.log(doc_freq[text], len(pages)) for text in texts
        ) / sum(map(len, texts))
        return len(nodes), 0.2 * presentation + 0.8 * content

    def render_page(page):
        inner_html = {
            name: "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
            for name, blocks in page.items()
        }
        return "".join(
            f"<div class={name}>{blocks}</div>" for name, blocks in inner_html.items()
        )

    outlines = outline_pages(
        pages_of(
            [
                (n, "http://a/", render_page(page))
                for n, page in enumerate(pages + pages[:3])
            ]
        )
    )
    tree_df = build_site_style_tree(summarize_outlines(outlines)).frame
    assert_rows_equal(
        tree_df.select("pages", "importance"),
        map(expected_importance, [*pools, "own"]),
        tolerance=1e-6,
    )


def test_handles_edge_case_pages(pages_of):
    long_text = prose(random.Random(3), 200_000)
    cases = [
        (1, "http://a/", None, ""),
        (1, "http://a/", "", ""),
        (2, "http://a/", "<nav>only a menu</nav>", ""),
        (3, "http://b/", f"<p>{long_text}", long_text),
        (3, "http://d/", long_text.replace(" ", "<p>"), long_text.replace(" ", "\n")),
        *[
            (
                None,
                "http://c/",
                "<div>same \U00010400</div><p>page",
                "same \U00010400\npage",
            )
        ]
        * 4,
        *[
            (4, None, f"<div>alike</div><p>no host {n}", f"alike\nno host {n}")
            for n in range(4)
        ],
    ]
    result_df = extract_main_text(
        with_colliding_columns(pages_of([case[:3] for case in cases]))
    )
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_empty_input_returns_no_rows(pages_of):
    assert extract_text_by_page(pages_of([])) == {}


def markup_to_text(markup):
    blocks = re.split(
        r"</?(?:p|h1|br)>",
        re.search(r"(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = [
        (page_id, markup_to_text(markup))
        for page_id, markup in read_rows(medium_tables, "pages", "page_id", "html")
    ]
    assert_rows_equal(
        main_texts(spark, medium_tables).select("page_id", "text"), expected
    )


def test_extracts_sample_articles_when_all_containers_are_plain_divs(
    pages_of, medium_tables
):
    pages = read_rows(medium_tables, "pages", "page_id", "html")
    div_pages = [
        (
            n,
            "http://a/",
            re.sub('<(/?)(nav|article|footer|div class="ad")>', r"<\1div>", markup),
        )
        for n, markup in pages
    ]
    assert extract_text_by_page(pages_of(div_pages)) == {
        page_id: markup_to_text(markup) for page_id, markup in pages
    }
