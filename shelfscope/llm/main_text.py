"""Main text of web pages: boosted trees over DOM nodes, decoded along the tree.

A page is parsed into its block elements and the runs of text inside them. Each
node is described by the density of text and links below it, the words of its
tag and attributes and of those around it, its depth, and its share among its
siblings. Boosted trees give the probability that a node belongs to the main
text. Choosing nodes one by one could keep a paragraph of a dropped sidebar, so
the choice is made for the whole tree: the likeliest one in which everything
below a dropped node is dropped.

The trees are trained on generated pages whose main text is known; their layouts
vary in markup, order and length, and their words are random letters, so the
model knows structure and no language. Scoring is one pass over the pages.

A null, empty or text-free page gives an empty text. Broken markup is read as
browsers do: unclosed elements end with their parent or where the next one
starts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.boosting import Trees, train

TRAINING_PAGES = 1500

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*+)>|<[!?/][^>]*+>""")
# Elements that start a new line of text, those that show none, and those that end an open one of the listed kinds.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN = frozenset("button datalist noscript option select svg template".split())
# Elements that hold characters only, up to their own end tag; none of them is shown.
RAW = frozenset("iframe script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# Words in tags, classes, ids and roles that usually mark the main text, or what stands around it.
MAIN_WORDS = frozenset("article main content post entry story text prose".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert aside author banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer form header login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related replies "
    "reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar widget".split()
)
FEATURES = 14


@lru_cache(maxsize=10_000)
def _hints(tag: str, attributes: str) -> tuple[int, int]:
    """Whether the tag, class, id and role have words of the main text, and of other parts."""
    named = re.findall(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", attributes)
    words = {tag, *(w.lower() for w in re.findall("[a-zA-Z][a-z]*", " ".join(named)))}
    return int(bool(words & MAIN_WORDS)), int(bool(words & OTHER_WORDS))


def next_tag(html: str, at: int, last: int) -> tuple[int, int, re.Match | None] | None:
    """Start and end of the first tag or comment from ``at`` on, with its match if it is a tag.

    ``last`` is the place of the last ``>``. Tags are not looked for beyond it, so broken markup takes no longer than other text.
    """
    while (start := html.find("<", at)) >= 0:
        if start > last:
            start = html.find("<!--", start)  # still hides the rest
        if start < 0:
            return None
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            return start, end + 3 if end >= 0 else len(html), None
        if tag := TAG.match(html, start):
            return start, tag.end(), tag
        at = start + 1
    return None


class Names:
    """Names of open elements, innermost last, that are looked up in constant time."""

    def __init__(self):
        self.names: list[str] = []
        self.counts: Counter[str] = Counter()

    def __len__(self) -> int:
        return len(self.names)

    def __contains__(self, name: str) -> bool:
        return self.counts[name] > 0

    def push(self, name: str) -> None:
        self.names.append(name)
        self.counts[name] += 1

    def pop(self) -> str:
        self.counts[self.names[-1]] -= 1
        return self.names.pop()

    def close_all(self, name: str) -> None:
        """Close the outermost element of that name with all it holds."""
        while name in self:
            self.pop()


class Page:
    """Nodes of a page in document order. ``text`` is None for elements; ``end`` is the node after a node's last descendant."""

    def __init__(self, html: str):
        self.parent, self.end, self.text, self.links = [], [], [], []
        self.hints: list[tuple[int, int]] = []
        self.attributes: list[str] = []
        self.open: list[int] = []
        self.names = Names()  # of the open elements
        self.run: list[str] = []
        self.linked, self.in_link = 0, False
        self.hidden = Names()  # open elements from the outermost hidden one on
        self._add("", "", None)
        self._open("", 0)
        at, last = 0, html.rfind(">")
        while found := next_tag(html, at, last):
            start, end, tag = found
            self._write(html[at:start])
            at = end
            if not tag or not (name := tag[2]):
                continue
            name = name.lower()
            if name in RAW and not tag[1]:
                if "svg" in self.hidden and tag[3].endswith("/"):
                    continue
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at, last + 1)
                at = close.end() if close else len(html)
            elif (self.hidden or name in HIDDEN) and self._hide(name, tag[3], bool(tag[1])):
                continue
            elif name in BLOCKS:
                self._block(name, tag[3], bool(tag[1]))
            elif name == "a":
                self.in_link = not tag[1]
            elif name == "br":
                self.run.append(" ")
        self._write(html[at:])
        self._close(0)

    def _add(self, tag: str, attributes: str, text: str | None) -> None:
        self.parent.append(self.open[-1] if self.open else 0)
        self.end.append(len(self.end) + 1)
        self.text.append(text)
        self.links.append(self.linked if text else 0)
        self.hints.append(_hints(tag, attributes))
        self.attributes.append(attributes)

    def _open(self, name: str, node: int) -> None:
        self.open.append(node)
        self.names.push(name)

    def _write(self, piece: str) -> None:
        if piece and not self.hidden:
            piece = unescape(piece)
            self.run.append(piece)
            if self.in_link:
                self.linked += len(piece)

    def _hide(self, name: str, attributes: str, closing: bool) -> bool:
        """Follow a tag at or in a hidden element; False if it ends that element and counts outside."""
        hidden = self.hidden
        if closing:
            if name in hidden:
                while hidden.pop() != name:
                    pass
                return True
            # The end of an element around it ends a hidden one; inline elements end only those that browsers treat as inline.
            outer = name in self.names if name in BLOCKS else bool(hidden) and hidden.names[0] in ("option", "svg")
            if outer:
                self.hidden = Names()
            return not outer
        if "svg" in hidden:
            if name in BLOCKS and "foreignobject" not in hidden:  # not part of a drawing, so its end tag is missing
                hidden.close_all("svg")
                if not hidden:
                    return False
            elif attributes.endswith("/"):
                return True
        if name in ("option", "button"):
            hidden.close_all(name)
        if name not in VOID and not (name == "svg" and attributes.endswith("/")):
            hidden.push(name)
        return True

    def _flush(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                self._add("", "", text)
            self.run, self.linked = [], 0

    def _close(self, depth: int) -> None:
        self._flush()
        while len(self.open) > depth:
            self.end[self.open.pop()] = len(self.end)
            self.names.pop()

    def _block(self, name: str, attributes: str, closing: bool) -> None:
        self._flush()
        if closing:
            if name in self.names:
                names = self.names.names
                self._close(next(d for d in range(len(names) - 1, 0, -1) if names[d] == name))
            return
        ended = ENDS.get(name, set()) | {"p"}
        while self.names.names[-1] in ended:
            self._close(len(self.open) - 1)
        self._add(name, attributes, None)
        if name != "hr":
            self._open(name, len(self.end) - 1)


def features(page: Page) -> np.ndarray:
    """One row per node."""
    n = len(page.parent)
    parent, end, node = np.array(page.parent), np.array(page.end), np.arange(n)
    own = np.array([len(t) if t else 0 for t in page.text])

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[node]

    # A node's opening counts for all nodes up to its end, so running sums give depth and the hints above.
    def above(values: np.ndarray) -> np.ndarray:
        steps = np.concatenate([values, [0]])
        np.subtract.at(steps, end, values)
        return np.cumsum(steps[:-1])

    main, other = np.array(page.hints).T
    chars, links, leaves = below(own), below(np.array(page.links)), below(own > 0)
    children = np.bincount(parent[1:], minlength=n)
    return np.column_stack([
        np.log1p(chars),
        links / np.maximum(chars, 1),
        np.log1p(chars / np.maximum(leaves, 1)),
        np.log1p(chars[parent] / np.maximum(children[parent], 1)),
        chars / np.maximum(chars[parent], 1),
        chars / max(chars[0], 1),
        np.log1p(children[parent]),
        above(np.ones(n, dtype=np.int64)),
        main,
        other,
        np.minimum(above(main), 3),
        np.minimum(above(other), 3),
        np.minimum(below(main), 3),
        own > 0,
    ]).astype(float)


def decode(page: Page, probability: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which nothing below a dropped node is kept."""
    probability = np.clip(probability, 1e-6, 1 - 1e-6)
    dropped = np.concatenate([[0], np.cumsum(np.log(1 - probability))])
    drop = (dropped[page.end] - dropped[:-1]).tolist()
    keep = np.log(probability).tolist()
    for node in range(len(keep) - 1, 0, -1):
        keep[page.parent[node]] += max(keep[node], drop[node])
    kept = [keep[0] > drop[0]]
    for node in range(1, len(keep)):
        kept.append(kept[page.parent[node]] and keep[node] > drop[node])
    return kept


def generated_page(dice: random.Random) -> str:
    """A page of random words whose main text stands in elements marked ``data-main``."""

    def words(low: int, high: int) -> str:
        return " ".join("".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=dice.randint(1, 11))) for _ in range(dice.randint(low, high)))

    def links(item: str) -> str:
        return "".join(f'<{item}><a href="/x">{words(1, 3)}</a></{item}>' for _ in range(dice.randint(2, 12)))

    def prose(most: int) -> str:
        return "".join(f"<p>{words(1, dice.choice([4, 30, 150]))}</p>" for _ in range(dice.randint(1, most)))

    def main() -> str:
        extra = [f"<h2>{words(1, 6)}</h2>", f"<blockquote>{words(5, 40)}</blockquote>", f"<ul><li>{words(2, 12)}</li><li>{words(2, 12)}</li></ul>", f"<pre>{words(3, 30)}</pre>"]
        body = dice.choice([f"<h1>{words(1, 12)}</h1>", ""]) + prose(12) + "".join(dice.sample(extra, dice.choice([0, 0, 1, 2]))) + dice.choice(["", prose(4)])
        tag = dice.choice(["article", "article", "main", "section", 'div class="content"', 'div id="post"', 'div class="entry-text"', 'div role="main"', "div"])
        return f"<{tag} data-main>{body}</{tag.split()[0]}>"

    def other(kind: str) -> str:
        tag = {
            "menu": ["nav", 'div class="menu"', 'div id="navbar"', 'ul class="nav"'],
            "header": ["header", 'div class="header"', 'div id="page-header"'],
            "footer": ["footer", 'div class="footer"', 'div id="footer"'],
            "side": ["aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="related"'],
            "notice": ['div class="cookie-notice"', 'div class="notice"', 'div class="alert"', 'div id="consent"', 'p class="notice"'],
            "advert": ['div class="ad"', 'div class="advert"', 'section class="sponsored"', 'div id="banner"', 'div class="promo"'],
            "form": ["form", 'div class="newsletter"', 'form class="search"'],
            "comments": ['section class="comments"', 'div id="comments"', 'div class="replies"'],
        }[kind]
        tag = dice.choice(tag)
        inside = {
            "menu": lambda: f"<ul>{links('li')}</ul>",
            "header": lambda: dice.choice([words(1, 8), f"<div>{words(1, 5)}</div>{links('span')}", f"<h1>{words(1, 5)}</h1>"]),
            "footer": lambda: dice.choice([words(1, 40), f"<p>{words(2, 30)}</p>{links('span')}"]),
            "side": lambda: dice.choice([f"<h3>{words(1, 4)}</h3><ul>{links('li')}</ul>", prose(3)]),
            "notice": lambda: words(2, 40),
            "advert": lambda: dice.choice([words(1, 40), prose(2)]),
            "form": lambda: f"<label>{words(1, 5)}</label><input><p>{words(1, 10)}</p>",
            "comments": lambda: "".join(f'<div class="comment"><p>{words(1, 60)}</p></div>' for _ in range(dice.randint(1, 8))),
        }[kind]()
        return f"<{tag}>{inside}</{tag.split()[0]}>"

    before = [other(k) for k in ("header", "menu", "notice", "advert", "side") if dice.random() < 0.5]
    after = [other(k) for k in ("side", "advert", "form", "comments", "footer") if dice.random() < 0.5]
    center = main()
    if dice.random() < 0.3:  # something foreign between the paragraphs
        center = center.replace("</p><p>", f"</p>{other(dice.choice(['advert', 'form', 'side', 'notice']))}<p>", 1)
    body = "".join(before) + center + "".join(after)
    return f"<html><head><title>{words(1, 9)}</title></head><body>{dice.choice([body, f'<div>{body}</div>'])}</body></html>"


def main_nodes(page: Page) -> np.ndarray:
    """Labels of a generated page: 1 for nodes of the main text and all nodes around it."""
    label = np.zeros(len(page.parent))
    start = next(n for n, a in enumerate(page.attributes) if "data-main" in a)
    label[start : page.end[start]] = 1
    for node in range(start, page.end[start]):
        if page.hints[node][1]:
            label[node : page.end[node]] = 0
    node = start
    while node:
        node = page.parent[node]
        label[node] = 1
    return label


def fit(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Train the node model on ``pages`` generated pages."""
    dice, rows = random.Random(1), []
    for _ in range(pages):
        page = Page(generated_page(dice))
        rows += zip(features(page).tolist(), main_nodes(page).tolist(), strict=True)
    return Trees(train(spark.createDataFrame(rows, "features array<double>, label double")))


def extract(pages: list[str], trees: Trees) -> list[str]:
    """Main text of each page, its blocks joined by two line breaks."""
    parsed = [Page(html) for html in pages]
    scores = trees.probability(np.concatenate([features(p) for p in parsed])) if parsed else np.zeros(0)
    out, at = [], 0
    for page in parsed:
        kept = decode(page, scores[at : at + len(page.parent)])
        at += len(page.parent)
        out.append("\n\n".join(t for t, k in zip(page.text, kept, strict=True) if t and k))
    return out


def main_text(spark: SparkSession, html: Column) -> Column:
    """The main text of each page in ``html``."""
    shared = spark.sparkContext.broadcast(fit(spark))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = shared.value
        for batch in batches:
            out = []
            for at in range(0, len(batch), 100):
                out += extract([h or "" for h in batch[at : at + 100].to_pylist()], trees)
            yield pa.array(out, pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(html)
