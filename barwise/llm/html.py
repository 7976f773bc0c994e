"""The main text of web pages, without the templates of their sites."""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.shared import map_texts, written

#: A subtree recurs if it stands beside so many different articles of a host.
LEAST_PAGES = 5
#: Steps from a menu or aside element to the texts that belong to it.
NEIGHBOURS = 3

#: Comments, elements whose content is not markup, tags, declarations, and last a tag that doesn't end.
MARKUP = (
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)({})>|<[!?/][^>]*+>|(<)(?=[a-z!?/])"
)
#: A quoted value may hold the sign that ends a tag.
TOKEN = re.compile(MARKUP.format(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"), re.S | re.I)
LOOSE = re.compile(MARKUP.format(r"[^>]*+"), re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand within a line of text; all others start and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements of running text, which are never part of a template inside an article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th tr tbody caption figcaption".split())
#: Elements that hold no article text.
ASIDE = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that name menus, notices, adverts, reader comments and the like.
LABEL = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|popup|promo\w*|related|share|sharing|sidebar|signup|site-?header|page-?header|social|sponsor\w*|subscribe|footer|contentinfo|complementary)"
)
LABELS = re.compile(rf"(?:^|[\s_-]){LABEL}(?:$|[\s_-])", re.I)
#: Names made up of such words and of words for boxes only: `share-buttons`, but not `share-price`.
WHOLE_LABEL = re.compile(
    rf"(?<!\S)(?:(?:area|bar|block|box|buttons?|container|form|icons?|items?|links?|list|panel|posts?|section|widget|wrap|wrapper)[_-])*+{LABEL}"
    rf"(?:[_-](?:{LABEL}|area|bar|block|box|buttons?|container|form|icons?|items?|links?|list|panel|posts?|section|widget|wrap|wrapper))*+(?!\S)",
    re.I,
)
#: Classes that tell how a page is laid out, not what the element is.
LAYOUT = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|content[_-]sidebar\S*)", re.I)
MAIN_ROLE = re.compile(r"\brole\s*=\s*[\"']?main\b", re.I)
#: A form around one of these is the frame of a whole page.
PAGE_PARTS = frozenset("article main nav footer".split())
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Tags that an opening tag closes if they are still open, and the elements past which it doesn't look.
CLOSES = {"li": "p li", "dd": "p dt dd", "dt": "p dt dd", "tr": "p tr td th", "td": "p td th", "th": "p td th", "option": "p option", "body": "p head"}
CLOSES = {tag: ends.split() for tag, ends in CLOSES.items()}
ENDS = ["p"]
BOUNDS = frozenset("ul ol dl table select article section div main body aside nav".split())


class Subtree(NamedTuple):
    #: Hash of the source, and the range of pieces.
    key: int
    first: int
    stop: int
    #: Whether it is an aside element, or most of its text is in links, as in a menu.
    site: bool


class Page(NamedTuple):
    """A page's text in pieces, None at each border of a block; `dropped` and `articles` are ranges of pieces."""

    pieces: list[str | None]
    dropped: list[tuple[int, int]]
    articles: list[tuple[int, int]]
    subtrees: list[Subtree]
    #: Numbers of subtrees that stand side by side, with no text between them.
    beside: list[tuple[int, int]]


class Element:
    """An element that is still open."""

    __slots__ = ("tag", "first", "role", "around", "at", "digest", "last", "chars", "linked")

    def __init__(self, tag: str, start: int, first: int, role: str, around: float):
        self.tag, self.first, self.role, self.around = tag, first, role, around
        #: The source up to `at` is in the digest; a child's source is there as the child's own digest.
        self.at, self.digest = start, xxhash.xxh64()
        #: The subtree that ended last, if no text followed, and the characters of text, in links and in all.
        self.last, self.chars, self.linked = -1, 0, 0


def is_aside(tag: str, marks: str, in_article: bool) -> bool:
    """Whether an element's tag, or its classes, id and role, say that it holds no article text.

    In articles and for running text a whole name must say so, as their names often tell what they are about.
    """
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not marks or tag in ("html", "body", "main"):
        return False
    if tag == "article":  # `comment-body` names a comment, but `tag-cookies` an article's topic
        marks = " ".join(re.split("[_-]", word)[0] for word in marks.split())
    elif in_article or tag in PROSE:
        return bool(WHOLE_LABEL.search(marks))
    return bool(LABELS.search(LAYOUT.sub("", marks)))


def tokens(source: str) -> Iterator[re.Match]:
    """The markup of a page, in time that grows with its length, however broken it is."""
    for token in TOKEN.finditer(source):
        if token[5]:  # no tag ends outside quotes any more, so from here on quotes don't count
            yield from LOOSE.finditer(source, token.start(), source.rfind(">") + 1)
            return
        yield token


def parse(source: str) -> Page:
    """Read a page in one pass. Missing end tags are implied, and an end tag without a start is ignored.

    The articles are those inside the fewest aside elements, and the elements around them are not dropped.
    So a frame with a misleading class doesn't hide the article, and a teaser beside the article stays out.
    """
    page = Page([], [], [], [], [])
    open_: list[Element] = []
    # Where each tag is open, and which open elements are not inline, or are dropped.
    places: dict[str, list[int]] = defaultdict(list)
    blocks, bounds, drops, forms = [Element("", 0, 0, "", math.inf)], [], [], []
    asides: list[tuple[float, tuple[int, int]]] = []
    found: list[tuple[float, tuple[int, int]]] = []
    at = articles = 0

    def add(text: str) -> None:
        page.pieces.append(text)
        if size := len(text.strip()):
            block = blocks[-1]
            block.last, block.chars = -1, block.chars + size
            if places["a"]:
                block.linked += size

    def close(until: int, end: int) -> None:
        nonlocal articles
        while len(open_) > until:
            own = open_.pop()
            place = places[own.tag].pop()
            if bounds and bounds[-1] == place:
                bounds.pop()
            reach = (own.first, len(page.pieces))
            if open_:
                open_[-1].around = min(open_[-1].around, own.around)
            if own.role == "drop":
                (forms if own.tag == "form" else drops).pop()
                asides.append((own.around, reach))
            if own.role == "article":
                found.append((own.around, reach))
                articles -= 1
            if own.tag in INLINE:
                continue
            page.pieces.append(None)
            blocks.pop()
            outer = blocks[-1]
            own.digest.update(source[own.at : end])
            outer.digest.update(own.digest.digest())
            outer.at, outer.chars, outer.linked = end, outer.chars + own.chars, outer.linked + own.linked
            number = -1
            if own.role != "article" and not (articles and own.tag in PROSE) and own.tag not in ("html", "body"):
                number = len(page.subtrees)
                page.subtrees.append(Subtree(own.digest.intdigest() >> 1, *reach, own.role == "drop" or 2 * own.linked > own.chars))
                if outer.last >= 0:
                    page.beside.append((outer.last, number))
            outer.last = number

    for token in tokens(source):
        if token.start() > at:
            add(source[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            if places[tag]:
                close(places[tag][-1], at)
            continue
        if tag not in INLINE:
            page.pieces.append(" " if tag == "br" else None)
            if tag != "br":
                last = max((places[end][-1] for end in CLOSES.get(tag, ENDS) if places[end]), default=-1)
                if last > (bounds[-1] if bounds else -1):
                    close(last, token.start())
        if tag in VOID:
            continue
        marks = " ".join("".join(m) for m in MARKS.findall(token[4])) if "=" in token[4] else ""
        role, around = "drop" if is_aside(tag, marks, articles > 0) else "", math.inf
        main = tag == "main" or "main" in marks.lower().split() and not role
        if not articles and (tag in PAGE_PARTS or main):
            # The frame of a whole page is not dropped, nor is anything around its marked main part.
            sure = tag == "main" or main and MAIN_ROLE.search(token[4])
            for marked in (forms, drops) if sure else (forms,):
                while marked:
                    marked.pop().role = ""
        if not role and (tag == "article" or main):
            if not articles:
                around = len(drops) + len(forms)
            role, articles = "article", articles + 1
        own = Element(tag, token.start(), len(page.pieces), role, around)
        if role == "drop":
            (forms if tag == "form" else drops).append(own)
        if tag not in INLINE:
            blocks[-1].digest.update(source[blocks[-1].at : token.start()])
            blocks.append(own)
        if tag in BOUNDS:
            bounds.append(len(open_))
        places[tag].append(len(open_))
        open_.append(own)
    add(source[at:])
    close(0, len(source))

    least = min((around for around, _ in found), default=0)
    page.articles.extend(reach for around, reach in found if around == least)
    page.dropped.extend(reach for around, reach in asides if around > least)
    if least:
        # Comments or teasers may be the only marked articles of a page whose own text is not marked.
        other = page._replace(dropped=[reach for _, reach in asides], articles=[])
        if sum(text_sizes(other)) >= sum(text_sizes(page)):
            return other
    return page


def article_ranges(page: Page) -> list[tuple[int, int]]:
    return page.articles or [(0, len(page.pieces))]


def covered(ranges: Iterable[tuple[int, int]], size: int) -> list[bool]:
    """For each of `size` pieces, whether a range holds it."""
    steps = [0] * (size + 1)
    for first, stop in ranges:
        steps[first] += 1
        steps[stop] -= 1
    return [n > 0 for n in accumulate(steps[:size])]


def kept_pieces(page: Page, templates: frozenset[int] | set[int] = frozenset()) -> list[bool]:
    """Whether each piece is in the page's articles, or anywhere if none is marked, outside aside elements and templates."""
    size = len(page.pieces)
    gone = covered([*page.dropped, *((s.first, s.stop) for s in page.subtrees if s.key in templates)], size)
    return [own and not away for own, away in zip(covered(article_ranges(page), size), gone)]


def text_sizes(page: Page) -> list[int]:
    """The number of characters that each piece gives to the text before templates go."""
    return [len(piece.strip()) if keep and piece else 0 for piece, keep in zip(page.pieces, kept_pieces(page))]


def main_text(page: Page, templates: frozenset[int] | set[int]) -> str:
    """The text of the page's articles, or of all of it if none is marked, without aside elements and templates."""
    kept = kept_pieces(page, templates)
    blocks, block = [], []
    for piece, keep in zip([*page.pieces, None], [*kept, True]):
        if piece is None:
            if text := " ".join(html.unescape("".join(block)).split()):
                blocks.append(text)
            block = []
        elif keep:
            block.append(piece)
    return " ".join(blocks)


def _subtree_rows(sources: list[str | None]) -> tuple[list, ...]:
    """The subtrees of each page; those with text of their own, menus left out, also with each neighbour."""
    rows = []
    for i, source in enumerate(sources):
        page = parse(source or "")
        text = "".join(piece or "" for a, b in article_ranges(page) for piece in page.pieces[a:b])
        article = xxhash.xxh64_intdigest(text) >> 1
        before = [0, *accumulate(text_sizes(page))]
        shown = [before[s.stop] > before[s.first] for s in page.subtrees]
        seen = {s.key for s, own in zip(page.subtrees, shown) if own}
        own = {(s.key, None, s.site, s.key in seen) for s in page.subtrees}
        for pair in page.beside:
            for one, other in (pair, pair[::-1]):
                if shown[one] and not page.subtrees[one].site:
                    own.add((page.subtrees[one].key, page.subtrees[other].key, False, False))
        rows += [(i, article, *row) for row in own]
    return tuple(zip(*rows)) or ([], [], [], [], [], [])


def page_templates(pages: DataFrame, least: int = LEAST_PAGES) -> DataFrame:
    """Hashes of the subtrees of each page that are templates of its host: host, page, templates.

    `pages` has host, page (a hash of the source) and html. A subtree recurs if it comes with `least`
    different articles, so copies of one page don't make a template. What recurs is a template if it is an
    aside element or its text is mostly links. Other text is one if it belongs to a template: the two stand
    side by side on at least half of the pages that have either. So the notice below a menu goes, and so does
    the slogan above that notice, but a heading or an answer that several pages happen to share stays. The
    size of the host doesn't matter. Each list holds only what the page has and would show, so it is bounded
    by the page. Pages without templates are left out.
    """
    kinds = {"article": pa.int64(), "subtree": pa.int64(), "beside": pa.int64(), "site": pa.bool_(), "shown": pa.bool_()}
    hosted = pages.where("host IS NOT NULL")
    subtrees = written(map_texts(hosted.select("host", "page", "html"), _subtree_rows, kinds, repeat=True), "subtrees")
    each = subtrees.groupBy("host", "subtree", "beside", "site", "article").count()
    counts = each.groupBy("host", "subtree", "beside", "site").agg(F.count("*").alias("articles"))
    common = written(counts.where(F.col("articles") >= least), "recurring")
    alone = common.where("beside IS NULL")
    one, other = (alone.select("host", F.col("subtree").alias(name), F.col("articles").alias(f"{name}_articles")) for name in ("subtree", "beside"))
    pairs = common.where("beside IS NOT NULL").join(one, ["host", "subtree"]).join(other, ["host", "beside"])
    together = written(pairs.where("2 * articles >= greatest(subtree_articles, beside_articles)").select("host", "subtree", "beside"), "together")
    templates = alone.where("site").select("host", "subtree")
    for _ in range(NEIGHBOURS):
        near = together.join(templates.withColumnRenamed("subtree", "beside"), ["host", "beside"]).select("host", "subtree")
        templates = written(templates.union(near).distinct(), "templates")
    return subtrees.where("shown").join(templates, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_set("subtree").alias("templates"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars, one row per input row.

    A null or empty page, or one without an article, has an empty text. A page without a host in its url
    loses no templates. Repeated rows stay, and an empty table gives no rows. Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one. Nothing else is left out. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"), F.xxhash64("html").alias("page"))
    # Written first, so Spark knows the lists' size and moves the pages only if it is large.
    templates = written(page_templates(hosted), "page-templates")
    both = F.struct("html", "templates").alias("both")
    known = hosted.join(templates, ["host", "page"], "left").select("page_id", "url", both)
    texts = map_texts(known, lambda rows: [[main_text(parse(r["html"] or ""), set(r["templates"] or ())) for r in rows]], {"text": pa.string()})
    return texts.withColumn("n_chars", F.length("text").cast("long"))
