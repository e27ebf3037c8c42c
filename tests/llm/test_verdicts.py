"""Quality rules, toxicity, URL verdicts and main text against plain Python and held-out rows."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import main_text, quality_rules, toxicity, url_filter


def plain_quality(text):
    """Words, word characters, symbols, repeated lines and words in repeated 8-word windows, by definition."""
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines, again = set(), 0
    for line in text.split("\n"):
        if re.search(word, line):
            again += line in lines
            lines.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(inside), failed


def test_quality_statistics(spark, odd_docs):
    dice = random.Random(3)
    texts = [d.text for d in odd_docs.collect()]
    for _ in range(150):
        some = [" ".join(dice.choices(["a", "bé", "c#", "dd", "日本"], k=dice.randint(1, 30))) for _ in range(4)]
        texts.append("\n".join(dice.choices(some, k=dice.randint(0, 6))) + dice.choice(["", "\n", " \r\n"]))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", quality_rules.judge(F.col("t")).alias("q")).select("t", "q.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_quality(r.t), r.t
        assert not (r.kept and r.base_failed)


def test_quality_keeps_prose_and_drops_repetition(spark):
    dice = random.Random(1)
    words = ["".join(dice.choices("abcdefghijk", k=dice.randint(2, 9))) for _ in range(500)]
    prose = [" ".join(dice.choices(words, k=300)) for _ in range(20)]
    lines = "\n".join([" ".join(words[:7]), " ".join(words[7:14])] * 3 + prose[0][:100].split("\n"))
    verdict = lambda texts: [r.k for r in spark.createDataFrame([(t,) for t in texts], "t string").select(quality_rules.judge(F.col("t"))["kept"].alias("k")).collect()]
    assert all(verdict(prose))
    assert not any(verdict([lines, " ".join(words[:5]) + " " + " ".join(words[:5] * 30), "word% " * 3 + "% ".join(words)]))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made up for the test: a text is toxic if it has one of a few invented insults."""
    dice = random.Random(6)
    words = ["".join(dice.choices("abcdefghijk", k=dice.randint(2, 9))) for _ in range(800)]
    rows = []
    for number in range(1500):
        toxic = number % 5 == 0
        text = dice.choices(words, k=dice.randint(5, 120)) + toxic * [dice.choice(["zorkly", "vumpish", "quexorant", "quexorling"])]
        dice.shuffle(text)
        rows.append((number, " ".join(text).capitalize() + ".", int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_rows(labelled, odd_docs):
    train = labelled.filter("doc_id % 3 <> 1")
    labels = train.select("doc_id", "toxic")
    score = toxicity.fit(toxicity.sample_labels(labelled, labels.unionByName(labels.limit(5))))
    rows = labelled.filter("doc_id % 3 = 1").select("toxic", score(F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.7) == bool(r.toxic) for r in rows]) > 0.97
    odd = odd_docs.select(score(F.col("text")).alias("s")).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.s <= 1 for r in odd)


def test_toxicity_without_both_classes(labelled):
    for rows, want in ((labelled.filter("toxic = 0"), 0.0), (labelled.filter("toxic = 1"), 1.0), (labelled.filter("false"), 0.0)):
        score = toxicity.fit(rows.select("text", F.col("toxic").alias("label")))
        assert labelled.limit(1).select(score(F.col("text")).alias("s")).first().s == want


@pytest.mark.parametrize("each", [1, 2, 3])
def test_toxicity_with_few_labels(labelled, each):
    rows = labelled.filter("toxic = 1").limit(each).unionByName(labelled.filter("toxic = 0").limit(each))
    score = toxicity.fit(rows.select("text", F.col("toxic").alias("label")))
    assert all(0 <= r.s <= 1 for r in labelled.limit(20).select(score(F.col("text")).alias("s")).collect())


RULES = [
    url_filter.Rule("bad", "/", "block"),
    url_filter.Rule("fine.bad", "/en/", "allow"),
    url_filter.Rule("good.org", "/", "allow"),
]


def test_url_parts_and_rules(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    rows = [
        (1, "http://A.Fine.BAD/en/x?q#f", None),
        (2, "https://fine.bad/de/", ""),
        (3, "https://notbad/", link("spam.bad", "Spam.bad", "other.bad")),  # links to blocked hosts only
        (4, "https://friend.net?x=/en/", link("good.org") * 3),
        (5, "https://good.org/a#b", link("friend.net", "trusted.net")),
        (6, "https://trusted.net/", link("spam.bad", "good.org")),
        (7, None, link("spam.bad")),
        (8, "no scheme", None),
        (9, "http://", None),
        (None, "https://spam.bad/a", "<a href=//friend.net>x</a><a href='/own'>"),
        (8, "no scheme", None),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, verdict string")
    found = url_filter.filter_urls(pages, RULES).collect()
    assert len(found) == len(rows)
    got = {r.page_id: tuple(r)[1:] for r in found}
    assert got[1] == ("a.fine.bad", "/en/x", "fine.bad/en/", "allow")
    assert got[2] == ("fine.bad", "/de/", "bad/", "block")
    assert got[3] == ("notbad", "/", None, "block")
    assert got[4] == ("friend.net", "", None, "allow")
    assert got[5][2:] == ("good.org/", "allow")
    assert got[6][3] == "allow"
    assert got[7] == got[8] == got[9] == ("", "", None, "allow")
    assert url_filter.filter_urls(pages.filter("false"), RULES).count() == 0


def test_scores_follow_pagerank(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("d", "a", 1)]
    seeds = {"a": 0.5, "d": 1.0, "b": 0.0}
    links += [(f"h{n}", f"h{n + 1}", 1) for n in range(12)]  # a long chain, whose far end must not keep what has only passed by
    seeds["h0"] = 1.0
    want = {}
    for _ in range(200):
        new = {h: 0.2 * s for h, s in seeds.items() if s}
        for a, b, n in links:
            if a in want:
                new[b] = new.get(b, 0) + 0.8 * want[a] * n / sum(m for x, _, m in links if x == a)
        want = new
    got = url_filter.propagate(spark.createDataFrame(links, "a string, b string, pages long"), spark.createDataFrame(list(seeds.items()), "host string, seed double"), 0.8, tolerance=1e-4)
    assert {r.host: r.score for r in got.collect()} == pytest.approx(want, abs=1e-3)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- note --><div class="ad">Buy now, buy cheap.</div>
<article><h1>Tea &amp; cake</h1><p><b>First  line
goes on.<br><p>Second &lt;line&gt; is a bit longer than the first one was.</p><p>Ok.</p></article>
<section class="comments"><p>I like this page very much, thanks for writing.</p></section><footer>&copy; 2024</footer>"""


def test_main_text(spark):
    rows = [(PAGE,), (None,), ("",), ("<",), ("plain words",), ("<p" * 2000,), ("<div>" * 3000 + "deep",)]
    out = [r.t for r in spark.createDataFrame(rows, "h string").coalesce(1).select(main_text.main_text(spark, F.col("h")).alias("t")).collect()]
    assert out[0] == "Tea & cake\n\nFirst line goes on.\n\nSecond <line> is a bit longer than the first one was.\n\nOk."
    assert out[1] == out[2] == "" and len(out) == len(rows)


@pytest.mark.parametrize(
    "hidden",
    [
        '<svg class="icon" />', '<svg><path d="M0"/><title/><text>no</text></svg>', "<div><svg><path></div>", "<svg><path>", "<span><svg><path></span>",
        "<form><datalist><option value=x></datalist></form>", "<form><select><option>no<option>no</form>", "<div><button>no</div>",
        "<template><div><p>no</p></div></template>", "<noscript><p>no</p></noscript>", "<button><span>no</span></button>",
        "<select><optgroup><option>no</select>", "<script>'<p>no</p>'</script>", "<textarea><p>no</textarea>",
    ],
)
def test_hidden_elements_take_no_other_text(hidden):
    for later in ("", "<svg></svg><select><option>no</option></select><button>no</button>"):
        page = main_text.Page(f"<body>{hidden}<p>First.</p><p>Second{hidden if hidden.endswith('/>') else ''} one.</p>{later}</body>")
        assert [t for t in page.text if t] == ["First.", "Second one."]


def test_main_text_of_unseen_layouts(spark):
    trees, dice, right = main_text.fit(spark), random.Random(77), 0
    for _ in range(200):
        html = main_text.generated_page(dice)
        page = main_text.Page(html)
        want = "\n\n".join(t for t, k in zip(page.text, main_text.main_nodes(page), strict=True) if t and k)
        right += main_text.extract([html], trees) == [want]
    assert right >= 190


def test_decoding_is_the_likeliest_consistent_choice():
    page = main_text.Page("<div><p>a<p>b</div><ul><li>c</ul>")
    n, dice = len(page.parent), np.random.default_rng(1)
    for _ in range(20):
        p = dice.uniform(0.05, 0.95, n)
        best = max(
            (sum(np.log(p[i] if c >> i & 1 else 1 - p[i]) for i in range(n)), c)
            for c in range(1 << n)
            if all(c >> page.parent[i] & 1 or not c >> i & 1 for i in range(n))
        )[1]
        assert main_text.decode(page, p) == [bool(best >> i & 1) for i in range(n)]


@pytest.mark.parametrize("html", [
    "<p" * 500_000, "<" + "a" * 1_000_000, "<p>" + "</i></b>" * 50_000 + "<div" * 100_000, "<div>" * 30_000 + "</span></td>" * 30_000,
    "<svg>" + "<g>" * 30_000 + "</x></td>" * 30_000, "<script>" + "</script" * 100_000, "<p>text<!-- " * 100_000, "<p '>" * 100_000 + "'",
])
def test_broken_pages_take_linear_time(html):
    start = time.process_time()
    main_text.Page(html)
    assert time.process_time() - start < 5
