"""Main text of web pages by the maximum-scoring subsequence of their tokens.

A page is a sequence of words, which score positive, and tags, which score
negative.  One scan finds the contiguous region with the highest total: the
article, since menus and notices hold few words between many tags.  How much
each kind of token counts is learnt from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)", re.I | re.S)
_MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that only mark up words within a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and parts of class, id and role names, whose words are never main text.
ASIDE = frozenset("aside button dialog footer form head menu nav title".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "footer menu nav navbar navigation newsletter notice popup promo related share sharing "
                        "sidebar social sponsored subscribe widget".split())


def tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """(kind, text, aside) of each token in order.

    The kind is ``word`` for a stretch of text, whose own text follows, else the
    tag with its slash.  ``aside`` tells whether it lies in an element that never
    holds main text.  An aside left open ends with the element around it.
    """
    opened: list[tuple[str, bool]] = []
    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield "word", page[at:found.start()], bool(opened and opened[-1][1])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            inside = bool(opened and opened[-1][1])
            if depth is not None:
                del opened[depth:]
            yield "/" + name, "", inside
            continue
        inside = bool(opened and opened[-1][1]) or name in ASIDE or (name == "header" and not any(
            o == "article" for o, _ in opened))
        if not inside and name not in ("html", "body", "main", "article"):
            names = " ".join(a or b or c for a, b, c in _MARKED.findall(found[4])).lower()
            inside = not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
        if name not in EMPTY and not found[4].endswith("/"):
            opened.append((name, inside))
        yield name, "", inside
    if at < len(page):
        yield "word", page[at:], bool(opened and opened[-1][1])


def _kind(token: tuple[str, str, bool]) -> str:
    kind, _, aside = token
    return f"{kind} aside" if aside else kind


def _amount(token: tuple[str, str, bool]) -> int:
    return len(token[1].split()) if token[0] == "word" else 1


def best_region(page: list[tuple[str, str, bool]], weights: dict[str, float]) -> tuple[int, int]:
    """First and last + 1 token of the contiguous region that scores highest;
    of equal ones the first, and an empty one if no token scores positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, token in enumerate(page):
        kind = _kind(token)
        total += _amount(token) * weights.get(kind, 1.0 if kind == "word" else 0.0 if kind == "word aside" else -1.0)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    return region


def fit_weights(pages: Iterable[tuple[list[tuple[str, str, bool]], tuple[int, int]]], rounds: int = 10) -> dict[str, float]:
    """Weights by kind of token, from pages and their true regions: whenever the
    best region differs from the true one, the tokens on which they disagree
    are moved (a structured perceptron).  Words stay positive, tags negative."""
    pages = list(pages)
    weights: dict[str, float] = {}
    for _ in range(rounds):
        wrong = 0
        for page, (begin, end) in pages:
            got = best_region(page, weights)
            change: dict[str, float] = defaultdict(float)
            for sign, (a, b) in ((1, (begin, end)), (-1, got)):
                for token in page[a:b]:
                    change[_kind(token)] += sign * _amount(token)
            for kind, x in change.items():
                if x:
                    wrong += 1
                    word = kind.startswith("word")
                    now = weights.get(kind, 1.0 if kind == "word" else 0.0 if word else -1.0) + max(-1.0, min(1.0, x))
                    weights[kind] = max(now, 1.0 if kind == "word" else 0.0) if word else min(now, -0.1)
        if not wrong:
            break
    return weights


def labelled_region(page: list[tuple[str, str, bool]]) -> tuple[int, int] | None:
    """The region that a page itself labels as its main text, by its only
    ``article`` or else ``main`` element; None if it does not."""
    for name in ("article", "main"):
        begin = [i for i, t in enumerate(page) if t[0] == name]
        end = [i for i, t in enumerate(page) if t[0] == "/" + name]
        if len(begin) == len(end) == 1 and begin[0] + 1 < end[0]:
            return begin[0] + 1, end[0]
    return None


def region_text(page: list[tuple[str, str, bool]]) -> str:
    """The words of a region that are not aside: character references decoded,
    white space within a block as one space, blocks joined by a line feed."""
    blocks, block = [], []
    for kind, text, aside in page:
        if kind == "word":
            if not aside:
                block.append(text)
        elif kind.lstrip("/") not in INLINE:
            blocks.append(block)
            block = []
    lines = (" ".join(html.unescape("".join(b)).split()) for b in (*blocks, block))
    return "\n".join(line for line in lines if line)


def extract_text(page: str | None, weights: dict[str, float]) -> str:
    """The main text of a page; empty for null and for pages without words."""
    found = list(tokens(page or ""))
    begin, end = best_region(found, weights)
    return region_text(found[begin:end])


def fit_on_pages(pages: DataFrame, html_col: str = "html", most: int = 300, longest: int = 50_000) -> dict[str, float]:
    """Weights learnt from at most ``most`` pages, of at most ``longest``
    characters, that label their main text themselves (``labelled_region``)."""
    sample = (pages.select(F.col(html_col).alias("html"))
              .where(F.col("html").rlike("(?i)<(article|main)[ >]") & (F.length("html") <= longest))
              .orderBy(F.xxhash64("html"), "html").limit(most).toArrow())
    read = [list(tokens(p)) for p in sample["html"].to_pylist()]
    return fit_weights((page, region) for page in read if (region := labelled_region(page)))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               weights: dict[str, float] | None = None) -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points) per page.

    ``weights`` are learnt from the pages themselves where none are given.
    Null and empty pages have an empty text; every row gives one, repeated or not.
    """
    weights = fit_on_pages(pages, html_col) if weights is None else weights

    def run(batches):
        for batch in batches:
            texts = [extract_text(p.as_py(), weights) for p in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], names=["id", "url", "text", "n_chars"])

    kept = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    types = kept.schema
    return (kept.mapInArrow(run, f"id {types['id'].dataType.simpleString()}, url {types['url'].dataType.simpleString()}, "
                                 "text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col}))
