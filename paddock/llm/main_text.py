"""Main text of web pages by a vote of each host's pages.

Pages of one host share a template.  Every page scores the containers that hold
its text and names the best one by its generalised path: the tags from the body
down, with classes and without numbers.  The path with most votes on a host is
then used to extract all its pages again, so that a page on which a long footer
or a comment wins by chance still gives its article.  A path is widened to all
that belongs to the article, such as a title and lead before its body.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from posixpath import commonpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.arrow_rows import map_values

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: Elements whose content is no markup or no text.
OPAQUE = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "select", "annotation", "annotation-xml"}

#: Elements that hold other blocks and may be a page's main container.
CONTAINERS = {
    "html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center", "ul", "ol", "dl",
    "nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset", "button", "figure", "blockquote", "details",
}

#: Further elements that begin and end a block of text.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "hr", "dt", "dd", "th", "caption", "figcaption", "address",
          "summary", "thead", "tfoot", "legend", "head"}

#: Containers that are parts of an article and never the whole.
INNER = {"table", "tbody", "tr", "td", "ul", "ol", "dl", "blockquote", "figure", "details"}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements and words in class, id or role that mark text beside the article.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo",
    "promoted", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
#: Words after an aside's name that leave it one, and words before it that tell of something else: a page with a sidebar is none.
_PARTS = {
    "area", "bar", "block", "body", "box", "container", "content", "form", "group", "inner", "item", "items", "left", "link", "links",
    "list", "main", "outer", "panel", "posts", "right", "section", "thread", "wrap", "wrapper",
}
_READERS = {"comment", "comments", "disqus", "replies"}
_TRAITS = {"has", "with", "without", "tag", "category"}
_SITE_HEADERS = {"header", "site-header", "page-header", "top-header", "header-top"}

#: How surely an element is an aside: its name mentions one among other words, its tag is a form's, or its name or tag says so.
MENTIONED, FORM, SURE = 1, 2, 3

#: Elements within one another that are told apart.  Deeper ones, as on pages that never close a tag, count as part of the last.
DEEPEST = 60

#: Characters that a block must still count for with a container further out.
LEAST_WORTH = 1 / 64

#: A block of text: the path of its container, the text, its characters of link text, and whether it is a heading.
Block = tuple[str, str, int, bool]


def host_of(url: Column) -> Column:
    """The lower-case host of a url; an empty text where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _names_aside(name: str) -> int:
    """Whether a class, id or role calls its element an aside (``SURE``), only mentions one (``MENTIONED``), or neither (0)."""
    words = [w for w in re.split(r"[-_]+", name) if w]
    if name in _SITE_HEADERS:
        return SURE
    if ASIDE_WORDS.isdisjoint(words) or words[0] in _TRAITS:
        return 0
    while words[-1] in _PARTS or words[-1].isdigit():
        words.pop()
    return SURE if words[-1] in ASIDE_WORDS and words[0] != "no" else MENTIONED


def _read_tag(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """An element's name in a generalised path, and how surely it is an aside."""
    label = tag
    aside = 0 if tag not in ASIDE_TAGS or (in_article and tag == "header") else FORM if tag in ("form", "fieldset") else SURE
    for name, value in _ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        classes = value.strip("\"'").lower().split()
        if name.lower() == "id" and tag == "section" and in_article and _READERS.isdisjoint(re.split(r"[-_\s]+", " ".join(classes))):
            # Sections of an article are named after their headings, whatever these are about.
            continue
        aside = max([aside, *map(_names_aside, classes)])
        if name.lower() == "class" and classes:
            label = f"{tag}.{re.sub(r'[0-9/]+', '', classes[0])}"
    if tag in ("html", "body", "main") or (tag == "article" and (aside < SURE or not in_article)):
        aside = 0
    return label, aside


class _Page:
    """The containers and named elements of a page in page order, and the pieces of text in them."""

    def __init__(self) -> None:
        self.tags, self.labels, self.asides, self.parents = [""], [""], [0], [0]
        #: For each block its container, whether it is a heading, and its pieces: their element, text and length of link text.
        self.blocks: list[tuple[int, bool, list[tuple[int, str, int]]]] = []

    def add(self, parent: int, tag: str, label: str, aside: int) -> int:
        self.tags.append(tag)
        self.labels.append(label)
        self.asides.append(aside)
        self.parents.append(parent)
        return len(self.tags) - 1

    def paths(self) -> list[str]:
        """The path of every element; equal ones share one string."""
        known: dict[tuple[str, str], str] = {}
        found = [""]
        for label, parent in zip(self.labels[1:], self.parents[1:], strict=True):
            above = found[parent]
            found.append(known.get((above, label)) or known.setdefault((above, label), f"{above}/{label}" if above else label))
        return found

    def beside(self) -> list[bool]:
        """For each element whether it is an aside or in one."""
        found = [False]
        for aside, parent in zip(self.asides[1:], self.parents[1:], strict=True):
            found.append(aside > 0 or found[parent])
        return found

    def clear_wrappers(self) -> None:
        """Take the name of an aside from elements that hold the article.

        Names that only mention an aside are judged first, and outer elements
        before inner ones.
        """
        in_article = [False]
        for parent in self.parents[1:]:
            in_article.append(in_article[parent] or self.tags[parent] in ("article", "main"))
        # Of each element: characters outside links, blocks that have some, headings among them, outermost articles, and characters of links.
        own = [[0, 0, 0, 0, 0] for _ in self.tags]
        for element, tag in enumerate(self.tags):
            own[element][3] = int(tag in ("article", "main") and not self.asides[element] and not in_article[element])
        for container, heading, pieces in self.blocks:
            size = 0
            for element, text, linked in pieces:
                own[element][0] += len(text.strip()) - linked
                own[element][4] += linked
                size += len(text.strip()) - linked
            own[container][1] += size > 0
            own[container][2] += size > 0 and heading
        held = [row.copy() for row in own]
        for element in range(len(own) - 1, 0, -1):
            held[self.parents[element]] = [a + b for a, b in zip(held[self.parents[element]], held[element], strict=True)]
        # A mere mention is no proof: such an element is only left out if it holds little but links, like a menu.
        for element in range(1, len(own)):
            if self.asides[element] == MENTIONED and held[element][4] <= held[element][0]:
                self.asides[element] = 0

        def outside() -> list[int]:
            free = [row for row, aside in zip(own, self.beside(), strict=True) if not aside]
            return [sum(column) for column in zip(*free, strict=True)]

        free = outside()
        for levels in ((MENTIONED, FORM), (SURE,)):
            for element in range(1, len(own)):
                if self.asides[element] in levels and _wraps(held[element], free, in_article[element], self.asides[element]):
                    self.asides[element] = 0
                    free = outside()


def _wraps(held: list[int], free: list[int], in_article: bool, aside: int) -> bool:
    """Whether an element holds the article, by what is in it and what stands free of all asides.

    An element that is surely named as an aside may just be longer than the
    article, so it counts only if no article is left without it.
    """
    if held[0] <= free[0] or free[3] > in_article:
        return False
    if held[3] == 1 or aside < SURE:
        return True
    return held[1] > 1 and not 0 < free[2] < free[1] and free[0] * 20 < held[0]


def _parse(html: str) -> _Page:
    page = _Page()
    path, pieces = [0], []
    # Open elements that are too deep to be told apart, by tag.
    deeper: Counter[str] = Counter()
    in_link, heading, at, size = False, False, 0, len(html)
    marked = html.rfind(">") + 1

    def end_block() -> None:
        nonlocal pieces
        if any(not text.isspace() for _, text, _ in pieces):
            page.blocks.append((path[-1], heading, pieces))
        pieces = []

    while at < size:
        # No tag ends behind the last ">", so what is left is text up to an open comment.
        mark = _MARKUP.search(html, at) if at < marked else None
        piece = html[at : mark.start()] if mark else html[at:].partition("<!--")[0]
        if piece:
            piece = unescape(piece)
            pieces.append((path[-1], piece, len(piece.strip()) if in_link else 0))
        if not mark:
            break
        at = mark.end()
        tag = (mark[2] or mark[5] or "").lower()
        if not tag:
            continue
        closing = bool(mark[1] or mark[4])
        if tag in OPAQUE:
            if not closing and not (mark[3] or mark[6] or "").endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b", re.IGNORECASE).search(html, at)
                at = html.find(">", end.end()) + 1 if end else 0
                at = at or size
            continue
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append((path[-1], " ", 0))
            continue
        block = tag in CONTAINERS or tag in BLOCKS
        if block:
            end_block()
            heading = not closing and tag in HEADINGS
        if closing:
            if deeper[tag]:
                deeper[tag] -= 1
            elif any(page.tags[x] == tag for x in path):
                while page.tags[path.pop()] != tag:
                    pass
            continue
        if block and page.tags[path[-1]] == "p":
            path.pop()
        attributes = mark[3] or mark[6] or ""
        # Ids of headings repeat their words, and names within a line belong to a sentence: neither tells of an aside.
        if tag in CONTAINERS or ("=" in attributes and tag in BLOCKS and tag not in HEADINGS and tag != "hr"):
            label, aside = _read_tag(tag, attributes, any(page.tags[x] in ("article", "main") for x in path))
            if len(path) > DEEPEST:
                deeper[tag] += tag in CONTAINERS
            elif tag in CONTAINERS or aside:
                path.append(page.add(path[-1], tag, label, aside))
    end_block()
    return page


def blocks(html: str) -> list[Block]:
    """The page's blocks of text outside menus, notices and the like, in page order.

    Each is the path of its container, its text with single spaces, how many of
    its characters are link text, and whether it is a heading.  An element is not left out for its name if
    it holds the article: many pages say on an outer element that they have a
    sidebar or take comments, or wrap everything in one form.
    """
    page = _parse(html)
    page.clear_wrappers()
    beside, paths, found = page.beside(), page.paths(), []
    for container, heading, pieces in page.blocks:
        kept = [(text, linked) for element, text, linked in pieces if not beside[element]]
        joined = " ".join("".join(text for text, _ in kept).split())
        if joined:
            found.append((paths[container], joined, min(sum(linked for _, linked in kept), len(joined)), heading))
    return found


def _within(path: str, container: str) -> bool:
    return not container or path == container or path.startswith(f"{container}/")


def _holder(path: str) -> str:
    """The container that a block is counted for: the one around all tables, lists and quotes that it is in."""
    parts = path.split("/")
    inner = (i for i, part in enumerate(parts) if part.partition(".")[0] in INNER)
    return "/".join(parts[: next(inner, len(parts))])


def _is_wider_article(found: list[Block], outer: str, inner: str, by_size: bool) -> bool:
    """Whether the blocks that stand in the outer container, but not in the inner one, are text of the same article."""
    tags = [part.partition(".")[0] for part in outer.split("/")]
    if "article" in tags:
        return True
    paths = {block[0] for block in found}
    inside = {path for path in paths if _within(path, inner)}
    around = {path for path in paths if _within(path, outer)} - inside
    text = [(i, block) for i, block in enumerate(found) if block[0] in around and len(block[1]) > 2 * block[2]]
    if not text:
        return False
    places = [i for i, block in enumerate(found) if block[0] in inside]
    if "main" in tags and "article" not in [part.partition(".")[0] for part in inner.split("/")]:
        return True
    if any(block[3] for _, block in text) and not any(found[i][3] for i in places):
        return True
    # What follows the article directly in the body is the page's small print.
    end = places[-1] if places and tags[-1] in ("body", "html", "") else len(found)
    if any(_holder(block[0]) == outer and i < end for i, block in text):
        return True
    size = sum(len(found[i][1]) - found[i][2] for i in places)
    return by_size and 3 * sum(len(block[1]) - block[2] for _, block in text) >= size


def widened(found: list[Block], container: str, by_size: bool = False) -> str:
    """The outermost container around the given one whose further blocks are text of the same article.

    These are a heading or lead that stands before the container, all else in an
    article element, and with ``by_size`` also neighbours with much text.
    """
    outer, paths = container, {block[0] for block in found}
    while outer and not all(_within(path, container) for path in paths):
        outer = outer.rpartition("/")[0]
        if outer and _is_wider_article(found, outer, container, by_size):
            container = outer
    return container


def best_container(found: list[Block]) -> tuple[str, float]:
    """Path and score of the container with most text of its own, widened to the whole article.

    Containers further out count half for each step.  Tables, lists and quotes
    are parts of an article and no candidates.
    """
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked, _ in found:
        worth, path = max(0, len(text) - 2 * linked), _holder(path)
        while path and worth >= LEAST_WORTH:
            scores[path] += worth
            worth /= 2
            path = path.rpartition("/")[0]
    best, score = max(scores.items(), key=lambda x: (x[1], x[0]), default=("", 0.0))
    return widened(found, best, by_size=True), score


def text_below(found: list[Block], container: str) -> str:
    """The page's article, one block a line, by the container that its host's pages have it in.

    If the page has less than half of its text there, its own best container
    counts too, and the text of the smallest container around both is taken.
    """
    inside = [block for block in found if container and _within(block[0], container)]
    if not inside or 2 * sum(len(b[1]) - b[2] for b in inside) < sum(len(b[1]) - b[2] for b in found):
        own, _ = best_container(found)
        container = commonpath([own, container]) if inside and own else own
    container = widened(found, container)
    return "\n".join(block[1] for block in found if _within(block[0], container))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host`` and ``container``: the path that most pages of the host vote for; ties go to the higher total score."""

    def run(values: list[bytes | None]) -> dict[str, list]:
        best = [best_container(blocks(v.decode("utf-8", "replace"))) if v else ("", 0.0) for v in values]
        return {"container": [b[0] for b in best], "score": [b[1] for b in best]}

    votes = map_values(pages.select(host_of(F.col(url)).alias("host"), html), ["host"], html, "container STRING, score DOUBLE", run)
    counted = votes.where("container != ''").groupBy("host", "container").agg(
        F.count("*").alias("votes"), F.sum(F.round("score").cast("bigint")).alias("score")
    )
    return counted.groupBy("host").agg(F.max(F.struct("votes", "score", "container"))["container"].alias("container"))


def extract(pages: DataFrame, keep: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """Columns ``keep`` and ``text``: the main text of every page, an empty one if there is none.

    White space within a block becomes one space, and blocks are joined by one
    line feed.  A null page is an empty one, and pages without a host vote
    together.  Repeated rows give repeated rows, an empty table an empty one.
    """
    paths = host_paths(pages, url, html)
    # The winning path travels in front of its page, which is only moved if the table of paths is too large to be sent around.
    marked = (
        pages.select(*keep, host_of(F.col(url)).alias("__host"), F.col(html).alias("__html"))
        .join(paths.withColumnRenamed("host", "__host"), "__host", "left")
        .withColumn("__page", F.concat(F.coalesce("container", F.lit("")), F.lit("\n"), F.coalesce("__html", F.lit(""))))
    )

    def run(values: list[bytes]) -> dict[str, list]:
        texts = []
        for value in values:
            container, _, page = value.decode("utf-8", "replace").partition("\n")
            texts.append(text_below(blocks(page), container))
        return {"text": texts}

    return map_values(marked, keep, "__page", "text STRING", run)
