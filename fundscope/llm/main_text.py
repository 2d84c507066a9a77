"""The main text of web pages as the maximum-scoring run of a page's tokens.

A page is a sequence of words and tags. Words score positive and tags negative; the weights
come from pages whose own markup names their article: text in elements that hold article
text there scores high, and tags that stand outside articles cost much. One linear scan then
finds the run of tokens with the highest sum. Text of elements inside the run that are not
part of an article, such as forms or reader comments, is left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 3000  # labelled pages that the weights are learned from, at most
MOST_KINDS = 20_000  # element kinds that weights are kept for, the most frequent first

INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
LEFT_OUT = set(
    "aside button canvas dialog footer iframe menu nav noscript object option script select style svg template textarea title".split()
)
# Elements left out as well, but which may hold the whole page: one form around everything, a head without an end tag.
MAY_FRAME = {"form", "head"}
# Words in an element's class or id that mark text around an article.
AROUND = re.compile(
    r"(?i)(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disclaimer|footer|header|menu|nav\w*|newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)($|[\s_-])"
)
# Class names that tell of a layout (no-sidebar, with-sidebar), and headers of an article.
LAYOUT = re.compile(r"(?i)(?<!\S)(no|with|without|has|have)[_-]\S*|\b(entry|post|article|story|content)[_-]+header\b")
HEADER = re.compile(r"(?i)(?<![^\s_-])header(?![^\s_-])")
COMMENT = re.compile(r"(?i)(?<![^\s_-])comments?(?![^\s_-])")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Shares of a page's words from which a left-out element is the page's frame, when no element names itself the article.
FRAME_SHARE, NAMED_FRAME_SHARE = 0.5, 0.9
# Least size of the page's own article, as a share of the article text at the depth that has most.
ARTICLE_SHARE = 0.1
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<(script|style|title|textarea|noscript|template)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|$)|<[!?][^>]*(?:>|$)|([^<]+|<)""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


def stands_around(tag: str, named: str, article: bool) -> bool:
    """Whether an element's class and id mark its text as standing around an article.
    ``article`` says whether the element lies in one, where a header is the article's own."""
    if not AROUND.search(named) or tag in ("html", "body"):
        return False
    named = LAYOUT.sub(" ", named)
    if article or tag in HEADINGS:
        named = HEADER.sub(" ", named)
    return bool(AROUND.search(named))


class Element:
    """An element of a page, with what decides whether its text is left out."""

    __slots__ = ("tag", "kind", "parent", "article", "never", "around", "comment", "depth", "words", "out")

    def __init__(self, tag: str, named: str = "", parent: "Element | None" = None):
        up = parent or self
        if parent is None:
            self.article = self.never = self.comment = self.out = False
            self.depth = 0
        self.tag, self.parent, self.words = tag, parent, 0
        self.kind = f"{tag}.{named}" if named else tag
        # Left out unless it frames the article.
        self.around = tag in MAY_FRAME or stands_around(tag, named, up.article)
        self.depth = up.depth + self.around
        self.comment = up.comment or self.around and bool(COMMENT.search(named))
        # Left out whatever it frames; only the page's main element ends that.
        self.never = tag in LEFT_OUT or up.never and tag != "main"
        self.article = up.article or tag in ("article", "main")


def _leave_out(elements: list[Element], texts: list[tuple[Element, str]]) -> None:
    """Set ``out`` of each element; parents come before their children.

    An element that stands around articles by its name, or is a form, is kept if it frames the
    page's article. That is the article text with the fewest such elements around it, so teasers
    in a list of related pages do not count beside the article. On a page where no element names
    itself the article, a frame is an element that holds most of the page's words."""
    if any(e.around for e in elements):
        levels: Counter[int] = Counter()
        for e, text in texts:
            if not e.never and not e.comment:
                n = len(text.split())
                e.words += n
                if e.article:
                    levels[e.depth] += n
        most = max(levels.values(), default=0)
        if most:
            level = min(d for d, n in levels.items() if n >= ARTICLE_SHARE * most)
            for e in elements:
                if not e.article or e.depth != level:
                    e.words = 0
        for e in reversed(elements[1:]):
            e.parent.words += e.words
        for e in elements:
            share = 0 if most else FRAME_SHARE if e.tag in MAY_FRAME else NAMED_FRAME_SHARE
            if e.words > share * elements[0].words:
                e.around = False
    for e in elements[1:]:
        # What an element of LEFT_OUT leaves out is passed on by ``never``.
        e.around = e.around or e.parent.around
        e.out = e.never or e.around


def tokens(page: str) -> Iterator[tuple[str | None, str, str, bool, bool]]:
    """The page's tags and texts in order: ``tag, kind of element, text, article, left out``.

    A text has no tag; its kind is that of the innermost element which is not inline. The last
    two say whether the token lies in an element that names itself the article, and whether it lies in one
    whose text is not part of an article."""
    root = Element("")
    open_, elements = [root], [root]
    found: list[tuple[str | None, str, str, Element]] = []
    for m in _TOKEN.finditer(page):
        text = m[5]
        if text is not None:
            found.append((None, open_[-1].kind, text, open_[-1]))
            continue
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE or tag in VOID:
            found.append((tag, tag, "", open_[-1]))
        elif m[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            if depth:
                kind = open_[depth].kind
                del open_[depth:]
                found.append((tag, kind, "", open_[-1]))
        else:
            element = Element(tag, " ".join(a or b or c for a, b, c in _NAMED.findall(m[4])), open_[-1])
            found.append((tag, element.kind, "", open_[-1]))
            open_.append(element)
            elements.append(element)
    _leave_out(elements, [(e, text) for tag, _, text, e in found if tag is None])
    for tag, kind, text, e in found:
        yield tag, kind, text, e.article, e.out


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """For each kind of element, the share of its tokens that lie in articles, from a bounded
    sample of the pages that name their article. Chosen by a hash of the address."""
    labelled = pages.filter(F.lower("html").rlike(r"<(article|main)\b")).select("url", "html")
    number = F.xxhash64("url", "html")
    # Only the hashes are ranked, so no task gathers pages.
    last = labelled.select(number.alias("number")).orderBy("number").limit(SAMPLE_PAGES).agg(F.max("number")).first()[0]
    sample = labelled.filter(number <= F.lit(last).cast("bigint"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for page in batch["html"]:
                for tag, kind, text, article, out in tokens(page):
                    if not out and (tag or not text.isspace()):
                        n = seen.setdefault(kind, [0, 0])
                        n[0] += 1
                        n[1] += article
            yield pd.DataFrame([(k, *n) for k, n in seen.items()], columns=["kind", "n", "inside"])

    rows = sample.select("html").mapInPandas(count, "kind string, n bigint, inside bigint").groupBy("kind")
    rows = rows.agg(F.sum("n").alias("n"), F.sum("inside").alias("inside")).orderBy(F.desc("n"), "kind").limit(MOST_KINDS)
    return {r["kind"]: (r["inside"] + 0.5) / (r["n"] + 1) for r in rows.collect()}


def main_text(page: str | None, inside: dict[str, float]) -> str:
    """The text of the page's best run: blocks in page order, one to a line."""
    if not page:
        return ""
    parts, scores = [], []
    for tag, kind, text, article, out in tokens(page):
        # What the page itself names its article needs no guess, so rare elements don't cut it short.
        share = 1.0 if article and not out else inside.get(kind, inside.get(kind.partition(".")[0], 0.5))
        if tag:
            scores.append(-0.05 if out or tag in INLINE or tag == "br" else -0.1 - 30 * (1 - share) ** 2)
        elif out:
            scores.append(0.0)
        else:
            scores.append(len(text.split()) * max(0.01, share))
        parts.append((tag, text, out))
    # The run with the highest sum, by one scan.
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best and not math.isclose(total, best):
            best, first, last = total, start, i + 1
    blocks, block = [], []
    for tag, text, out in parts[first:last]:
        if tag and (tag not in INLINE):
            blocks.append(block)
            block = []
        elif not tag and not out:
            block.append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html`` and any others) with ``text``, the main text of each page.

    A null or empty page, and one without words outside of menus and the like, gives an empty
    text. An existing column named ``text`` is replaced.
    """
    inside = learn_weights(pages)
    kept = [c for c in pages.columns if c != "text"]

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, inside) for p in page])

    return pages.select(*kept, extract("html").alias("text"))
