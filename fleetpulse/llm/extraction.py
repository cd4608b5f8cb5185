"""Main text of web pages by gradient-boosted trees over the elements of a page.

A page is read into its block elements. Each is described by the density of
text, links and tags in its subtree, its depth and place, what its tag and
attributes are named after, and how it compares with its siblings and parent.
Boosted trees give each element the odds of being main text, and a pass from
the leaves up chooses, for every element, whether to take it whole, drop it
whole, or leave the choice to its children at a price. So an element is never
taken from a dropped one, and a short paragraph goes with its article.

The pages have no labels. The trees are trained on pages composed for that from
paragraphs of up to ``MAX_SAMPLE`` of the given pages, none longer than ``MAX_SAMPLE_CHARS``: main text in containers
of many kinds among menus, sidebars, notices, adverts, forms and comments,
named as on the web or not at all.

Defined results for odd rows: a null or empty page has an empty text; markup
that is cut short or badly nested is read as browsers do, an open paragraph ends
where the next block begins, a tag without its ``>`` ends where the next one begins, and a skipped element without its end tag ends with
its parent; repeated rows each get their text; an empty table
gives an empty result.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.boosting import BoostedTrees, train

MAX_SAMPLE = 200
MAX_SAMPLE_CHARS = 200_000
TRAINING_PAGES = 500
PAGES_AT_ONCE = 256
#: What leaving the choice to the children costs, in log odds.
SPLIT_PRICE = 2.0

BLOCKS = frozenset("""html body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table
    thead tbody tfoot tr td th caption blockquote pre figure figcaption form fieldset details summary address hr center""".split())
SKIPPED = frozenset("script style head noscript template svg iframe object select textarea button title".split())
#: Skipped elements whose content is not markup: only their own end tag ends them.
RAW = frozenset("script style title textarea".split())
#: What can stand in a head; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that the start of the same or a related one ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

MAIN_NAMES = "article main content post entry story body text blog news page prose".split()
OTHER_NAMES = """nav menu header footer sidebar aside ad ads advert banner cookie notice consent comment comments reply form
    login search share social related promo sponsored widget breadcrumb pagination tags newsletter subscribe popup modal toolbar copyright""".split()

# Whatever begins like markup matches, if only to the next "<" or the end, so that broken pages are read once as well.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*'|["'])*+)>?|<[!?][^>]*+>?""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Element:
    """A block element; ``blocks`` are the numbers of the text blocks that begin directly in it."""

    __slots__ = ("tag", "names", "depth", "children", "blocks", "text", "links", "tags")

    def __init__(self, tag: str, names: set[str], depth: int):
        self.tag, self.names, self.depth = tag, names, depth
        self.children: list[Element] = []
        self.blocks: list[int] = []
        self.text = self.links = self.tags = 0


def read_page(html: str) -> tuple[Element, list[str]]:
    """The tree of block elements, and the page's text blocks in order."""
    root = Element("html", set(), 0)
    open_: list[tuple[str, Element | None]] = [("html", root)]
    block_at = [0]  # where the block elements are in open_
    count: Counter[str] = Counter()  # the open elements but the first, by tag
    blocks: list[str] = []
    parts: list[str] = []
    at, links, within = 0, 0, root
    hidden = 0  # where the outermost skipped element is in open_

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            within.blocks.append(len(blocks))
            within.text += len(text)
            blocks.append(text)

    def close(k: int) -> None:
        nonlocal within, links, hidden
        if any(e is not None for _, e in open_[k:]):
            end_block()
        links -= sum(t == "a" for t, _ in open_[k:])
        count.subtract(t for t, _ in open_[k:])
        del open_[k:]
        while block_at[-1] >= k:
            block_at.pop()
        hidden = hidden if hidden < k else 0
        within = open_[block_at[-1]][1]

    while at < len(html):
        m = _MARKUP.search(html, at)
        text = html[at:m.start() if m else len(html)]
        if open_[-1][0] == "head" and text.strip():
            close(len(open_) - 1)
        if not hidden:
            parts.append(text)
            if links:
                within.links += len(text)
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if count[tag] > 0:
                close(next(i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag))
            continue
        if open_[-1][0] == "head" and tag not in IN_HEAD:
            close(len(open_) - 1)
        in_svg = tag == "svg" or count["svg"] > 0
        if in_svg and m[3].endswith("/"):
            continue
        if tag in RAW and not in_svg:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if hidden or tag in SKIPPED:
            if hidden and open_[hidden][0] in ("button", "select") and any(count[t] > 0 for t, by in ENDED_BY.items() if tag in by):
                # The next item or cell ends the one around them.
                for i in range(len(open_) - 1, 0, -1):
                    if tag in ENDED_BY.get(open_[i][0], ()):
                        close(i)
                        break
                    if open_[i][0] in ("ul", "ol", "dl", "table"):
                        break
            if hidden or tag in SKIPPED:
                if tag not in VOID:
                    hidden = hidden or len(open_)
                    links += tag == "a"
                    count[tag] += 1
                    open_.append((tag, None))
                continue
        within.tags += 1
        if tag in VOID:
            parts.append(" ")
            continue
        if tag in BLOCKS:
            i = block_at[-1]
            if i and (open_[i][0] == "p" or tag in ENDED_BY.get(open_[i][0], ())):
                close(i)
            end_block()
            names = {w for v in _NAMES.findall(m[3]) for w in re.findall("[a-z]+", v.lower())}
            new = Element(tag, names, within.depth + 1)
            within.children.append(new)
            within = new
            block_at.append(len(open_))
            open_.append((tag, new))
        else:
            links += tag == "a"
            open_.append((tag, None))
        count[tag] += 1
    end_block()
    return root, blocks


def describe(root: Element) -> tuple[list[Element], np.ndarray]:
    """All elements, each after its parent, and a row of features for each."""
    order, parents = [root], [-1]
    for i, e in enumerate(order):  # grows while it is read
        order += e.children
        parents += [i] * len(e.children)
    total = np.array([[e.text, e.links, e.tags, e.tag == "p", len(e.blocks)] for e in order], float)
    for i in range(len(order) - 1, 0, -1):
        total[parents[i]] += total[i]
    own = np.array([[e.tag in MAIN_NAMES or bool(e.names & set(MAIN_NAMES)), e.tag in OTHER_NAMES or bool(e.names & set(OTHER_NAMES)),
                     e.tag in ("p", "blockquote", "pre"), e.tag[0] == "h" and e.tag[1:].isdigit(), e.tag in ("li", "ul", "ol"), e.tag == "form"]
                    for e in order], float)
    above = np.zeros((len(order), 2))
    for i in range(1, len(order)):
        above[i] = above[parents[i]] * 0.9 + own[parents[i], :2]
    parent = np.maximum(parents, 0)
    text = total[:, 0]
    link_share = total[:, 1] / (text + 1)
    siblings = np.array([len(order[p].children) for p in parent], float)
    return order, np.column_stack([
        np.log1p(text), link_share, total[:, 2] / (text + 1), total[:, 3] / (total[:, 4] + 1), text / (total[:, 4] + 1),
        [e.depth for e in order], np.arange(len(order)) / len(order), siblings, text / (text[parent] + 1), text / (text[0] + 1),
        link_share[parent], np.log1p(text[parent]), own, own[parent], above])


def choose(order: list[Element], odds: np.ndarray) -> set[int]:
    """The blocks of the best choice that never takes an element out of a dropped one."""
    number = {id(e): i for i, e in enumerate(order)}
    weight = np.array([np.log1p(e.text) for e in order])
    take, drop, best, split = (np.zeros(len(order)) for _ in range(4))
    for i in range(len(order) - 1, -1, -1):
        children = [number[id(c)] for c in order[i].children]
        own = weight[i] * np.array([-np.logaddexp(0, -odds[i]), -np.logaddexp(0, odds[i])])
        take[i], drop[i] = own[0] + take[children].sum(), own[1] + drop[children].sum()
        apart = own.max() + best[children].sum() - SPLIT_PRICE
        split[i] = bool(children) and apart > max(take[i], drop[i])
        best[i] = max(take[i], drop[i], apart if children else -np.inf)
    chosen: set[int] = set()
    todo = [(0, False)]
    while todo:
        i, taken = todo.pop()
        apart = not taken and split[i]
        whole = taken or not apart and take[i] > drop[i]
        if whole or apart and odds[i] > 0:
            chosen.update(order[i].blocks)
        if whole or apart:
            todo += [(number[id(c)], bool(whole)) for c in order[i].children]
    return chosen


def compose_page(rng: random.Random, paragraphs: list[str]) -> tuple[str, list[str]]:
    """A page for training, and its main blocks."""
    some = lambda a, b: [rng.choice(paragraphs) for _ in range(rng.randint(a, b))]
    few = lambda: " ".join(rng.choice(paragraphs).split()[:rng.randint(1, 15)])

    def named(names: list[str]) -> str:
        tag, name = rng.choice(["div", "div", "section", rng.choice(names)]), rng.choice(names)
        tag = tag if tag in BLOCKS else "div"
        return f"<{tag}{rng.choice(['', f' class={name}', f' id={name}'])}>|</{tag}>"

    def other() -> str:
        kind = rng.randrange(4)
        if kind == 0:
            inside = "<ul>" + "".join(f"<li><a href=#>{few()}</a></li>" for _ in range(rng.randint(2, 12))) + "</ul>"
            return rng.choice(["<nav>|</nav>", named(["nav", "menu", "related"])]).replace("|", inside)
        name = rng.choice([n for n in OTHER_NAMES if n != "form"])
        tag = rng.choice(["div", "div", "aside", "footer", "header", "form"])
        inside = few() if kind < 3 else "".join(f"<p>{p}</p>" for p in some(1, 3))
        return f"<{tag} class='{name}'>{inside}</{tag}>"

    title, body = few(), some(1, 12)
    inside = f"<h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in body)
    main = named(MAIN_NAMES).replace("|", inside)
    parts = [*(other() for _ in range(rng.randint(1, 4))), main, *(other() for _ in range(rng.randint(1, 4)))]
    page = "".join(parts)
    return f"<body>{named(['page', 'container', 'wrapper']).replace('|', page) if rng.random() < 0.3 else page}</body>", [title, *body]


def fit(pages: list[str]) -> BoostedTrees:
    """Trees trained on pages composed of the paragraphs in ``pages``."""
    paragraphs = [" ".join(b.replace("<", " ").replace("&", " ").split()) for html in pages for b in read_page(html)[1]]
    paragraphs = sorted({p for p in paragraphs if p}) or ["some text"]
    rng, x, y = random.Random(0), [], []
    for _ in range(TRAINING_PAGES):
        html, main = compose_page(rng, paragraphs)
        root, blocks = read_page(html)
        begin = next((i for i in range(len(blocks)) if blocks[i:i + len(main)] == main), 0)
        order, features = describe(root)
        inside = np.zeros((len(order), 2))
        number = {id(e): i for i, e in enumerate(order)}
        for i in range(len(order) - 1, -1, -1):
            for b in order[i].blocks:
                inside[i] += len(blocks[b]) * np.array([begin <= b < begin + len(main), 1])
            inside[i] += sum((inside[number[id(c)]] for c in order[i].children), np.zeros(2))
        x.append(features)
        y.append(inside[:, 0] > 0.5 * inside[:, 1])
    return train(np.concatenate(x), np.concatenate(y).astype(float))


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of every page, a line per block; the trees see the elements of all pages at once."""
    read = [read_page(html or "") for html in pages]
    described = [describe(root) for root, _ in read]
    if not read:
        return []
    odds = trees.log_odds(np.concatenate([x for _, x in described]))
    cuts = np.cumsum([len(order) for order, _ in described])[:-1]
    out = []
    for (_, blocks), (order, _), own in zip(read, described, np.split(odds, cuts)):
        chosen = choose(order, own)
        out.append("\n".join(b for i, b in enumerate(blocks) if i in chosen))
    return out


def sample_pages(pages: DataFrame) -> list[str]:
    """Up to ``MAX_SAMPLE`` pages, the same ones on every run. The ids are picked first, so that few pages travel."""
    short = pages.where(F.length("html") <= MAX_SAMPLE_CHARS).where("page_id IS NOT NULL")
    ids = [r.page_id for r in short.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(MAX_SAMPLE).collect()]
    return [r.html for r in short.where(F.col("page_id").isin(ids)).groupBy("page_id").agg(F.min("html").alias("html")).collect()]


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for ``pages`` (``page_id, url, html``)."""
    trees = pages.sparkSession.sparkContext.broadcast(fit(sample_pages(pages)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for at in range(0, batch.num_rows, PAGES_AT_ONCE)
                     for t in main_texts(batch["html"][at:at + PAGES_AT_ONCE].to_pylist(), trees.value)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
