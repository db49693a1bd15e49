"""All sites and pages in this module are synthetic test data."""

import html
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from termloom.llm import queries
from termloom.llm.html_extraction import extract_main_text, induce_wrappers
from termloom.llm.layouts import read_page
from termloom.llm.tables import SCHEMAS, read_table
from termloom.llm.tree_matching import Tree, match_trees
from tests.llm.support import prose, read_rows
from tests.support import rows

# The markup has no semantic tags or class names, so the main content can only be identified by comparing pages.
UNLABELLED_PAGE_TEMPLATE = """<div class=q1><a href=/>Home</a> <a href=/b>{teaser}</a></div>{optional}
<div class=q2><div class=zz>{about}</div><div class=yy><h1>{headline}</h1><div class=xx>{body}
<p>Enjoyed this? Tell a friend.</div><div class=ww>{comments}</div></div></div><div class=vv>{teaser}</div>"""


def make_unlabelled_page(rng: random.Random, n_paragraphs: int) -> tuple[str, str]:
    headline, *paragraphs = prose(rng, 4), *(
        prose(rng, 50) for _ in range(n_paragraphs)
    )
    commenters = [prose(rng, 1) for _ in range(rng.randint(0, 9))]
    comments = (
        f"<div class=uu><b>{commenter}</b><p>{prose(rng, 30)}</div>"
        for commenter in commenters
    )
    source = UNLABELLED_PAGE_TEMPLATE.format(
        teaser=prose(rng, 6),
        optional=rng.choice(["", f"<section>{prose(rng, 8)}</section>"]),
        about=prose(random.Random(0), 400),
        headline=headline,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        comments="".join(comments),
    )
    return source, "\n\n".join([headline, *paragraphs])


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P title='a>b'>x &amp;lt; <B>y</b>z<br>&#233;&nbsp;\n 1 < 2<p>b",
            ["x &lt; yz é 1 < 2", "b"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->d<script>e",
            ["d"],
        ),
        ("<div>a<div>b</div>c<hr>d</div></div><ul><li>e<li>f</ul>", list("abcdef")),
        (
            "<header><h1>site</h1></header><article><header><h1>a</h1></header>b<footer>f</footer></article>",
            ["a", "b"],
        ),
        (
            "<nav>n</nav><aside>s</aside><div id=cookie-bar>c</div><form>f</form><p class=read>a",
            ["a"],
        ),
        (
            "<p>a<section class=comments><article>a long comment</article></section>",
            ["a"],
        ),
        (
            "<form><div class=sidebar-grid><h1>all of it</h1><div class=sidebar>s</div></div></form>",
            ["all of it"],
        ),
        (
            "<div hidden><div>h</div>h</div>a<svg/>b<button>no</button><p style='display: none'>h<p>c",
            ["ab", "c"],
        ),
        (
            "<ul><li hidden>h<li>a<button>never closed</ul>b<span class=ad>buy</span>",
            ["a", "b"],
        ),
        (
            "<div class='post has-comments'><div class=post-header><h1>a</h1></div>bcd</div>",
            ["a", "bcd"],
        ),
        ("<div>" * 5000 + "deep &#" + "1" * 5000, ["deep \ufffd"]),
        (
            "<p>a<svg><title/><style type='text/css' /></svg><p>b<script src=/x/>c</script>",
            ["a", "b"],
        ),
        (
            "a<!-->b<!--->c<!-- x --!>d<script>e</scripts></script defer>f</br>g",
            ["abcdf g"],
        ),
        (
            "<h2 id=related-work>a</h2><h2 class=widget-title>w</h2><div id=related>r</div>",
            ["a"],
        ),
    ],
    ids=range(14),
)
def test_read_page_extracts_text_blocks(source, blocks):
    assert [block.text for block in read_page(source)[1]] == blocks


def test_tree_matching_preserves_order_and_prefers_equal_labels():
    left = Tree("0:body 1:div.new 1:div.text 2:h1 2:p 1:ul")
    right = Tree("0:body 1:ul 1:div.text 2:p 1:div.end 1:ul")
    score, pairs = match_trees(left, right)
    assert (score, sorted(pairs)) == (8, [(0, 0), (2, 2), (4, 3), (5, 5)])


def brute_force_match_score(left: Tree, right: Tree, a: int = 0, b: int = 0) -> int:
    """Return the best match score over all order-preserving alignments of child nodes."""
    if left.tags[a] != right.tags[b]:
        return 0
    a_children = left.children[a]
    b_children = right.children[b]
    alignments = (
        zip(x, y)
        for n in range(len(a_children) + 1)
        for x in combinations(a_children, n)
        for y in combinations(b_children, n)
    )
    children_score = max(
        sum(brute_force_match_score(left, right, *pair) for pair in alignment)
        for alignment in alignments
    )
    return children_score + 1 + (left.labels[a] == right.labels[b])


def test_tree_matching_agrees_with_brute_force():
    rng = random.Random(4)

    def make_random_tree() -> Tree:
        entries, depth = ["0:body"], 0
        for _ in range(rng.randrange(10)):
            depth = rng.randint(1, depth + 1)
            entries.append(f"{depth}:{rng.choice(['p', 'div', 'div.a', 'div.b'])}")
        return Tree(" ".join(entries))

    for left, right in ((make_random_tree(), make_random_tree()) for _ in range(500)):
        score, pairs = match_trees(left, right)
        assert (
            score
            == brute_force_match_score(left, right)
            == sum(1 + (left.labels[a] == right.labels[b]) for a, b in pairs)
        )
        assert all((left.parents[a], right.parents[b]) in pairs for a, b in pairs[1:])
        assert [b for _, b in sorted(pairs)] == sorted({b for _, b in pairs})


def test_tree_matching_handles_wide_and_deep_trees():
    wide_layout = " ".join(["0:body", *["1:div"] * 3000, "1:div.text", "2:p"])
    assert (3001, 1) in match_trees(
        Tree(wide_layout), Tree("0:body 1:div.text 2:p 1:ul")
    )[1]
    deep_layout = " ".join(f"{depth}:div" for depth in range(5000))
    assert (
        match_trees(Tree(f"{deep_layout} 5000:p"), Tree(f"{deep_layout} 5000:ul"))[0]
        == 10_000
    )


def test_removes_only_boilerplate_from_articles(table):
    rng = random.Random(3)
    first, last = prose(rng, 40), prose(rng, 40)
    comments = "<div class=x><b>Ann</b><p>Nice one.</div><div class=x><b>Bo</b><p>Not so.</div>"
    steps = "<div class=s><b>Step 1</b><p>Mix.</div><div class=s><b>Step 2</b><p>Bake.</div>"
    section_ids = ("related-work", "social-impact", "discussion")
    mid_article_cases = [
        (
            "<ul><li><a href=/a>One link</a><li><a href=/b>Another</a></ul>",
            ["One link", "Another"],
        ),
        ("<div class=social-impact><p>It mattered.</div>", ["It mattered."]),
    ]
    any_position_cases = [
        *(
            (f"<section id={name}><p>More.</section>", ["More."])
            for name in section_ids
        ),
        (
            "<div id=cookie-dough><h2>Cookie dough</h2><p>Mix.</div>",
            ["Cookie dough", "Mix."],
        ),
        (steps, ["Step 1", "Mix.", "Step 2", "Bake."]),
        (f"<h2>Cast</h2>{comments}", ["Cast", "Ann", "Nice one.", "Bo", "Not so."]),
        (
            "<ol class=commentlist><li><p>First!</ol><div id=disqus_thread><p>Loading</div>",
            [],
        ),
        (
            "<div class=cookieBanner><p>We use cookies.</div><div class=ad-leaderboard><p>Buy.</div>",
            [],
        ),
        (
            "<section id=related><h2>Related</h2><a href=/c>Another story to read</a></section>",
            [],
        ),
        (f"<section id=discussion><h2>Discussion</h2>{comments}</section>", []),
    ]
    cases = [
        (f"{fragment}<p>{last}", [*blocks, last])
        for fragment, blocks in mid_article_cases + any_position_cases
    ]
    cases += [*any_position_cases, (f"<div>{comments}</div>", [])]
    templates = [
        "<article>{}</article>",
        "<div><a href=/>Home</a></div><div class=x1>{}</div>",
    ]
    pages = [
        (template.format(f"<h1>Title</h1><p>{first}{rest}"), blocks)
        for template in templates
        for rest, blocks in cases
    ]
    actual = extract_main_text(
        table(
            SCHEMAS["pages"], [(n, None, source) for n, (source, _) in enumerate(pages)]
        )
    )
    expected = [["Title", first, *blocks] for _, blocks in pages]
    assert [
        text.split("\n\n") for _, text in rows(actual, "page_id", "text")
    ] == expected


@pytest.mark.parametrize("depth", [5, 5000])
def test_preserves_labels_shared_by_all_host_articles_at_any_depth(table, depth):
    rng, pages, expected = random.Random(5), [], []
    for n in range(5):
        title = prose(rng, 3)
        item = prose(rng, 4)
        step = prose(rng, 30)
        article = (
            f"<h1>{title}</h1><h2>Ingredients</h2><ul><li>{item}<li>Salt</ul><h2>Method</h2>"
            + f"<p>{step}" * (1 + n % 2)
            + f"<table><tr><td>Fat<td>{n} g<tr><td>Serves<td>4</table><p>Tell a friend."
        )
        back_link = "<ul><li><a href=/>Back</a></ul>" * (n == 0)
        source = (
            "<div>" * depth
            + f"<nav>Menu</nav>{back_link}<div class=ad>{n}</div><article>{article}"
        )
        pages.append((n, "http://a.test/", source))
        blocks = [
            title,
            "Ingredients",
            item,
            "Salt",
            "Method",
            *[step] * (1 + n % 2),
            "Fat",
            f"{n} g",
            "Serves",
            "4",
        ]
        expected.append((n, "\n\n".join(blocks)))
    assert (
        rows(extract_main_text(table(SCHEMAS["pages"], pages)), "page_id", "text")
        == expected
    )


def test_wrappers_extract_articles_without_semantic_markup(spark, data_dir):
    pages = read_table(spark, str(data_dir / "sf0.1"), "pages")
    source = F.regexp_replace("html", 'class="ad"', "class=k")
    for tag in ("nav", "article", "footer"):
        source = F.regexp_replace(
            F.regexp_replace(source, f"<{tag}>", f"<div class={tag[0]}>"),
            f"</{tag}>",
            "</div>",
        )
    unlabelled_pages = pages.withColumn("html", source)
    expected = rows(extract_main_text(pages))
    assert rows(extract_main_text(unlabelled_pages)) == expected
    assert (
        rows(
            extract_main_text(
                unlabelled_pages, induce_wrappers(unlabelled_pages.limit(0))
            )
        )
        != expected
    )


def test_template_selection_breaks_frequency_ties_by_largest_layout(table):
    pages = table(
        SCHEMAS["pages"],
        [(1, "http://a.test/", "<p>a"), (2, "http://a.test/", "<h1>b</h1><p>c")],
    )
    assert rows(induce_wrappers(pages), "template") == [("0:body 1:h1 1:p",)]


def test_query_extracts_article_from_every_page(spark, data_dir):
    folder, expected = data_dir / "sf0.1", []
    for page_id, url, source in sorted(
        read_rows(folder, "pages", "page_id", "url", "html")
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
        )
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert rows(queries.page_texts(spark, str(folder))) == expected


@pytest.mark.usefixtures("any_size")
def test_learns_template_from_unlabelled_pages(table):
    rng = random.Random(1)
    sources, articles = zip(
        *(make_unlabelled_page(rng, rng.randint(1, 6)) for _ in range(41))
    )
    pages = [(n, f"https://News.test/{n}", source) for n, source in enumerate(sources)]
    wrappers = induce_wrappers(table(SCHEMAS["pages"], pages[:30] + [pages[0]] * 200))
    actual = extract_main_text(table(SCHEMAS["pages"], pages), wrappers)
    assert rows(actual, "page_id", "text") == list(enumerate(articles))


def test_handles_edge_case_rows_revisions_long_pages_and_conflicting_columns(table):
    rng = random.Random(2)
    story = prose(rng, 80)
    long_page_blocks = [prose(rng, 20) for _ in range(20_000)]
    cases = [
        (None, None, "plain text", "plain text"),
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (3, "http://a.test/", "<nav>only a menu</nav><div class=ad>buy</div>", ""),
        (
            4,
            "http://a.test/",
            "<p>".join(long_page_blocks),
            "\n\n".join(long_page_blocks),
        ),
        *[(5, "http://b.test/", f"<h1>Same</h1><p>{story}", f"Same\n\n{story}")] * 4,
        *(
            (
                n,
                "http://c.test/",
                f"<h1>Same</h1><p>{story}<p>{n}",
                f"Same\n\n{story}\n\n{n}",
            )
            for n in range(6, 10)
        ),
    ]
    pages = table(
        f"{SCHEMAS['pages']}, host int, text int", [(*case[:3], 0, 0) for case in cases]
    )
    assert rows(extract_main_text(pages)) == [
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    ]


def test_empty_table(table):
    assert extract_main_text(table(SCHEMAS["pages"], [])).count() == 0
