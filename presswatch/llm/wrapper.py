"""Extract the main text of web pages by learning each host's template.

Pages of one host share a template.  Each page becomes a small tree of boxes; runs
of like siblings (list items, paragraphs) fold into one box.  The tree of every
page is aligned with its host's model page by simple tree matching, and each text
that stands in the same place on most pages is template.  The other texts are
content, unless the element or class around them names them as a menu, advert, form,
comment or the like.  An article mark is a hint: if the marked part holds
most of what is left, only that counts.  An article that mostly consists of template is a copy of
others on its host, and stays whole.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.common import written

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn del em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
# Elements that never hold main text, and words in a class, id or role that say the same.
SKIPPED = frozenset("script style template noscript head title nav footer aside form button select option textarea "
                    "iframe svg canvas object dialog menu".split())
NOTICES = frozenset("ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs "
                    "comment comments contentinfo complementary cookie cookies disqus footer form masthead menu nav "
                    "navbar navigation newsletter notice notices popup promo promos promotion related respond share "
                    "sharing sidebar social sponsor sponsored sponsors subscribe toolbar widget widgets".split())
# Words of those that name reader comments, which are never main text however long they are.
COMMENTS = frozenset("comment comments disqus respond".split())
# What may stand beside such a word in a name, as in site-footer, reader-comments or newsletter-signup.
PLACES = frozenset("area article articles bar block body bottom box consent container content form header inner item items "
                   "link links list main meta page policy post posts reader readers section signup site story thread "
                   "threads top user users wrap wrapper".split())
# Elements that frame the page or its text; their classes tell of the page, not of the element.
FRAMES = frozenset("html body main article".split())
# A notice of fewer characters may be longer than the article beside it.
SHORT_NOTICE = 200
# Boxes nested deeper than this lie side by side at this depth, as in browsers.
DEEPEST = 150
# Elements whose end tag may be left out before another of the same group, and the ones that hold such a group.
SIBLINGS = [({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"tr"}, {"table"}), ({"td", "th"}, {"tr", "table"})]
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header "
                             "hr main menu nav ol p pre section table ul".split())


class Box:
    """An element with its own text blocks and inner boxes."""

    __slots__ = ("name", "skipped", "notice", "comments", "article", "texts", "boxes")

    def __init__(self, name: str, skipped: bool = False, notice: bool = False, comments: bool = False,
                 article: bool = False) -> None:
        self.name, self.skipped, self.notice, self.comments, self.article = name, skipped, notice, comments, article
        self.texts: list[tuple[int, str]] = []
        self.boxes: list[Box] = []


@lru_cache(maxsize=10_000)
def names_any(words: frozenset[str], name: str) -> bool:
    """Whether a class, id or role as a whole names a notice of ``words``: sidebar or sidebar-2, but not has-sidebar."""
    parts = [part for part in re.split("[-_]+", name.lower().rstrip("0123456789")) if part]
    return not words.isdisjoint(parts) and all(part in NOTICES or part in PLACES for part in parts)


class PageParser(HTMLParser):
    """Builds the boxes of a page; copes with tags left open and pages cut short."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Box("page")
        self.open = [self.root]
        self.text: list[str] = []
        self.blocks = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.open[-1].texts.append((self.blocks, text))
            self.blocks += 1
        self.text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID or tag in INLINE:
            return
        self.end_block()
        if tag in CLOSES_PARAGRAPH and self.open[-1].name.split(".")[0] == "p":
            self.open.pop()
        self.end_sibling(tag)
        outer, named = self.open[-1], {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        article = outer.article or tag in ("article", "main")
        # A header within an article holds its headline.
        skipped = outer.skipped or tag in SKIPPED or tag == "header" and not outer.article
        words = [name for names in named.values() for name in names.split()]
        notice = tag not in FRAMES and any(names_any(NOTICES, word) for word in words)
        comments = tag not in ("html", "body", "main") and any(names_any(COMMENTS, word) for word in words)
        # Classes of a frame and those with a number differ from page to page.
        classes = [] if tag in FRAMES else [c for c in named.get("class", "").split() if not re.search("[0-9]", c)]
        box = Box(".".join([tag, *classes]), skipped, notice, comments, article)
        self.open[:DEEPEST][-1].boxes.append(box)
        self.open.append(box)

    def end_sibling(self, tag: str) -> None:
        """End the list item, term or cell before ``tag`` if its own end tag was left out."""
        for group, holders in SIBLINGS:
            if tag in group:
                for depth in range(len(self.open) - 1, 0, -1):
                    name = self.open[depth].name.split(".")[0]
                    if name in group:
                        del self.open[depth:]
                    if name in group or name in holders:
                        break

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or tag in INLINE:
            return
        names = [box.name.split(".")[0] for box in self.open]
        if tag in names[1:]:
            self.end_block()
            del self.open[len(names) - 1 - names[::-1].index(tag):]

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def parse_page(html: str) -> PageParser:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser


def fold(boxes: list[Box]) -> list:
    """The tree of boxes as [name, {digest: numbers of the texts}, inner trees], runs of like siblings folded.

    Every text of a run keeps its own digest, so that a menu is known beside a story in the same markup.
    """
    folded: list = []
    for box in boxes:
        if not folded or folded[-1][0] != box.name:
            folded.append([box.name, {}, []])
        for number, text in box.texts:
            digest = hashlib.md5(text.encode("utf-8", "replace")).hexdigest()[:12]
            folded[-1][1].setdefault(digest, []).append(number)
        folded[-1][2] += [inner for inner in box.boxes if not inner.skipped]
    for tree in folded:
        tree[2] = fold(tree[2])
    return folded


def match_trees(own: list, model: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching of two ordered lists of trees: size of the largest match, and the pairs matched.

    Two trees match only if their names are equal; order is kept.
    """
    best = [[(0, None)] * (len(model) + 1) for _ in range(len(own) + 1)]
    for i, a in enumerate(own, 1):
        for j, b in enumerate(model, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], key=lambda cell: cell[0])
            if a[0] == b[0]:
                inner, pairs = match_trees(a[2], b[2])
                if (size := best[i - 1][j - 1][0] + 1 + inner) > best[i][j][0]:
                    best[i][j] = size, (best[i - 1][j - 1], (a, b), pairs)
    size, step = best[-1][-1]
    matched = []
    while step:
        (_, before), pair, pairs = step
        matched += [pair, *pairs]
        step = before
    return size, matched


def model_of(html: str) -> str:
    """A page's folded tree as JSON: [name, {digest: number}, inner trees]."""
    count = iter(range(10 ** 9))

    def plain(trees: list) -> list:
        return [[name, {digest: next(count) for digest in texts}, plain(inner)] for name, texts, inner in trees]

    return json.dumps(plain(fold([parse_page(html).root])))


def same_texts(page: PageParser, model: str) -> dict[int, list[int]]:
    """The model's texts that stand in the same place on this page, by number, and their numbers here."""
    found: dict[int, list[int]] = {}
    for own, other in match_trees(fold([page.root]), json.loads(model))[1]:
        for digest in own[1].keys() & other[1].keys():
            found[other[1][digest]] = own[1][digest]
    return found


def constant_texts(page: PageParser, model: str, template: frozenset[int]) -> set[int]:
    """Numbers of the page's texts that are template."""
    constant = {own for number, texts in same_texts(page, model).items() if number in template for own in texts}
    marked, headlines, boxes = {}, set(), [page.root]
    for box in boxes:
        boxes += [inner for inner in box.boxes if not inner.skipped]
        if box.article:
            marked.update({number: len(text) for number, text in box.texts})
            if box.name.split(".")[0] == "h1":
                headlines.update(number for number, _ in box.texts)
    shared = marked.keys() & constant
    if 2 * len(shared) > len(marked) and 2 * sum(marked[number] for number in shared) > sum(marked.values()):
        constant -= shared
    return constant - headlines


def size_of(texts: list[tuple[int, str]]) -> int:
    return sum(len(text) for _, text in texts)


def without_notices(root: Box) -> list[Box]:
    """The boxes that neither their element nor their names rule out.

    Reader comments always go.  Another name never rules out a box that holds most of the page's text, unless that is a
    line beside a marked article.
    """
    boxes = [root]
    for box in boxes:
        boxes += [inner for inner in box.boxes if not inner.skipped]
    size = {}  # characters in a box, and those of them in articles
    for box in reversed(boxes):
        own = size_of(box.texts)
        inner = [size[id(b)] for b in box.boxes if not b.skipped]
        size[id(box)] = own + sum(s for s, _ in inner), own * box.article + sum(a for _, a in inner)
    whole, marked = size[id(root)]

    def ruled_out(box: Box) -> bool:
        held, held_marked = size[id(box)]
        return box.comments or box.notice and (2 * held <= whole or held < SHORT_NOTICE and marked > held_marked)

    kept = [root]
    for box in kept:
        kept += [inner for inner in box.boxes if not inner.skipped and not ruled_out(inner)]
    return kept


def main_text(html: str, model: str | None = None, template: frozenset[int] = frozenset()) -> str:
    """The page's content blocks in page order, joined by one space."""
    page = parse_page(html)
    if template:
        constant, boxes = constant_texts(page, model, template), [page.root]
        for box in boxes:
            boxes += box.boxes
            box.texts = [block for block in box.texts if block[0] not in constant]
    boxes = without_notices(page.root)
    blocks = [block for box in boxes for block in box.texts]
    marked = [block for box in boxes if box.article for block in box.texts]
    return " ".join(text for _, text in sorted(marked if 2 * size_of(marked) >= size_of(blocks) else blocks))


def extract(pages: DataFrame, share: float = 0.5, least_pages: int = 5) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``url`` and ``html``.  A text is template if it stands in the same place on over ``share``
    of the host's pages; hosts with fewer than ``least_pages`` pages, and pages
    without a URL, have no template.  Returns ``page`` (the row as it came) and ``text``.  Null or empty html
    gives an empty text; pages that repeat are treated one by one.
    """
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)
    rows = pages.select(F.struct("*").alias("page"), "html", F.nullif(F.lower(host), F.lit("")).alias("host"))
    usable = rows.where("host is not null and html <> ''").select("host", "html")

    @F.pandas_udf("string")
    def models(html: pd.Series) -> pd.Series:
        return html.map(model_of)

    @F.pandas_udf("array<int>")
    def same(html: pd.Series, model: pd.Series) -> pd.Series:
        return pd.Series([list(same_texts(parse_page(h), m)) for h, m in zip(html, model)])

    @F.pandas_udf("string")
    def texts(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for html, model, template in batches:
            yield pd.Series([main_text(h or "", m, frozenset(t if t is not None else ()))
                             for h, m, t in zip(html, model, template)], dtype=object)

    # Templates are small beside the pages; as tables of known size they reach the pages, not the other way round.
    model = written(usable.groupBy("host")
                    .agg(F.count("*").alias("host_pages"), F.min_by("html", F.xxhash64("html")).alias("html"))
                    .where(F.col("host_pages") >= least_pages)
                    .select("host", "host_pages", models("html").alias("model")))
    constant = (usable.join(model, "host").select("host", F.explode(same("html", "model")).alias("number"))
                .groupBy("host", "number").count())
    template = written(constant.join(model, "host").where(F.col("count") > share * F.col("host_pages"))
                       .groupBy("host").agg(F.first("model").alias("model"), F.collect_list("number").alias("template")))
    return rows.join(template, "host", "left").select("page", texts("html", "model", "template").alias("text"))
