"""The main text of web pages, by maximum-scoring subsequence.

A page is read as a run of words and tags.  Words score positive where they
stand in blocks that hold content on labelled pages, tags score negative, and
one linear scan finds the contiguous region of the highest total score.  Pages
label themselves where they mark their article; how often words of each kind
of block, and each kind of tag, lie inside such an article gives the weights.
Blocks inside the region that are no part of the text, such as adverts, menus
and reader comments, are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.store import bound_batches

# Labelled pages that the weights are learned from, at most about this many.
SAMPLE_PAGES = 2000

# Elements whose content is never shown as text.
HIDDEN = "script|style|noscript|template|svg|iframe|object|title|textarea|select|canvas|audio|video"
# Tags that a page's head may hold beside hidden elements; any other tag, or text, ends it.
HEAD_TAGS = set("head meta link base basefont bgsound".split())
# A hidden element, comment or declaration; a tag, its quoted values closed; or text up to the next tag.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^\"'<>]|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^\"'<>]|\"[^\"<]*\"|'[^'<]*')*|[^<>]*)>?|[^<]+|<", re.S | re.I)
MARKS = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements inside a line of text; all others end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp "
             "small span strike strong sub sup time tt u var wbr math mrow mi mn mo ms mtext mspace mfrac msqrt mroot "
             "mstyle msup msub msubsup munder mover munderover semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
# Elements that hold the main text whatever their marks say, such as <body class="no-sidebar">.
WHOLE = {"html", "body", "main"}
# Headings, paragraphs and what they stand in belong to the text whatever their own marks say.
TEXT = set("h1 h2 h3 h4 h5 h6 p blockquote pre figure figcaption table tbody thead tr td th".split())
# Elements, and names in their class, id or role, that mark no part of the main text.
BOILERPLATE = set("nav footer aside form button menu dialog".split())
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsored sponsor promo nav navbar navigation menu "
    "breadcrumb breadcrumbs footer sidebar widget related recommended share sharing social comment comments "
    "disqus cookie cookies consent notice popup modal newsletter subscribe login signup search pagination "
    "complementary contentinfo".split())
# A compound such as comment-list or site-footer marks boilerplate if it is made of those words and these alone.
NEUTRAL_WORDS = set(
    "area article articles aside bar block body bottom box button buttons container content div entry footer form global "
    "group header holder icons inner item items left link links list main message page post posts primary right secondary "
    "section site slot stories thread top unit wrap wrapper".split())
WORD_PART = re.compile(r"[^\W_]+")

# A word or tag of a kind that no labelled page shows.
PRIOR = {"word": 1.0, "tag": -0.2}


@lru_cache(10_000)
def _is_boilerplate(name: str, marks: str) -> bool:
    """Whether the element, or any of its marks as a whole, says that it is no part of the text."""
    if name in BOILERPLATE:
        return True
    parts = [set(WORD_PART.findall(mark)) for mark in marks.split()]
    return name not in TEXT and any(
        BOILERPLATE_WORDS & words and words <= BOILERPLATE_WORDS | NEUTRAL_WORDS for words in parts)


def read_page(source: str) -> Iterator[tuple]:
    """The page's parts in order.

    ("tag", kind, in_article, skipped) and ("text", kind, in_article,
    skipped, text): ``kind`` is the innermost open block, such as ``p`` or
    ``div.ad``; ``skipped`` tells that an open element marks boilerplate.
    """
    # Open blocks: name, kind, in article, boilerplate.
    open_blocks = [("", "", False, False)]
    in_head = False
    for token in TOKEN.finditer(source):
        name = token[3]
        if name is None:
            if token[0][0] != "<" or len(token[0]) == 1:
                if in_head and token[0].isspace():
                    continue
                in_head = False
                _, kind, inside, skipped = open_blocks[-1]
                yield "text", kind, inside, skipped, token[0]
            continue
        name = name.lower()
        if name == "head" and not token[2]:
            in_head = True
        if in_head:
            in_head = name in HEAD_TAGS and not (name == "head" and token[2])
            if name in HEAD_TAGS:
                continue
        if name in INLINE:
            if name == "br":
                yield "text", open_blocks[-1][1], open_blocks[-1][2], open_blocks[-1][3], " "
            continue
        if token[2]:
            kind, inside, skip = "/" + name, open_blocks[-1][2], open_blocks[-1][3]
            for depth in range(len(open_blocks) - 1, 0, -1):
                if open_blocks[depth][0] == name:
                    kind = "/" + open_blocks[depth][1]
                    del open_blocks[depth:]
                    break
            yield "tag", kind, inside and open_blocks[-1][2], skip
            continue
        marks = " ".join(a or b or c for a, b, c in MARKS.findall(token[4])).lower() if token[4] else ""
        if name in ("p", "li", "dt", "dd", "option", "tr", "td", "th") and open_blocks[-1][0] == name:
            open_blocks.pop()  # these end where the next one begins
        _, _, inside, skipped = open_blocks[-1]
        kind = f"{name}.{marks.split()[0]}" if marks.strip() else name
        inside_now = inside or name in ARTICLE or "articlebody" in marks
        # An article within another is a reader's comment or a teaser if its marks say so.
        whole = name in WHOLE or (name == "article" and all(block[0] != "article" for block in open_blocks))
        skip = (skipped and name not in WHOLE) or (not whole and _is_boilerplate(name, marks)) or (
            name == "header" and not inside)
        yield "tag", kind, inside, skip
        if name not in VOID and not token[0].endswith("/>"):
            open_blocks.append((name, kind, inside_now, skip))


def count_parts(pages: Iterator[str]) -> Counter:
    """How often words and tags of each kind lie inside and outside the article, on pages that mark one."""
    counts: Counter = Counter()
    for source in pages:
        parts = list(read_page(source))
        if any(part[2] for part in parts):
            for part in parts:
                size = len(part[4].split()) if part[0] == "text" else 1
                inside = part[2] and not (part[0] == "text" and part[3])
                counts["word" if part[0] == "text" else "tag", part[1], inside] += size
    return counts


def weights(counts: Counter) -> dict[tuple[str, str], float]:
    """The score of a word or tag by its kind: log odds of lying inside, for tags below zero."""
    learned = {}
    for what, kind in {key[:2] for key in counts}:
        odds = math.log((counts[what, kind, True] + 0.5) / (counts[what, kind, False] + 0.5))
        learned[what, kind] = max(-4.0, min(2.0, odds)) if what == "word" else max(-4.0, min(-0.1, odds))
    return learned


def extract(source: str, learned: dict[tuple[str, str], float]) -> str:
    """The text of the best region of one page, a line for each block."""
    parts = list(read_page(source))
    best = total = 0.0
    start = first = last = 0
    for i, part in enumerate(parts):
        what = "word" if part[0] == "text" else "tag"
        # What is left out anyway doesn't part the text around it.
        size = 0 if part[3] else 1 if what == "tag" else len(part[4].split())
        total += size * learned.get((what, part[1]), PRIOR[what])
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    blocks, block = [], []
    for part in parts[first:last]:
        if part[0] == "tag":
            blocks.append("".join(block))
            block = []
        elif not part[3]:
            block.append(html.unescape(part[4]))
    blocks.append("".join(block))
    return "\n".join(filter(None, (" ".join(x.split()) for x in blocks)))


def learn_weights(pages: DataFrame, source: str = "html", sample: int = SAMPLE_PAGES) -> dict[tuple[str, str], float]:
    """Weights from about ``sample`` pages, chosen by a hash of their source."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            total += count_parts(x for x in batch.column(0).to_pylist())
        kinds = [(*key, n) for key, n in total.items()]
        if kinds:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in zip(*kinds)], ["what", "kind", "inside", "n"])

    bound_batches(pages.sparkSession)
    some = pages.select(F.col(source).cast("string").alias("source")).where("source is not null")
    share = min(1.0, sample / max(1, some.count()))
    chosen = some.where(F.pmod(F.xxhash64("source"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (chosen.mapInArrow(counted, "what string, kind string, inside boolean, n long")
            .groupBy("what", "kind", "inside").agg(F.sum("n").alias("n")))
    return weights(Counter({(r.what, r.kind, r.inside): r.n for r in rows.collect()}))


def main_text(source: Column, learned: dict[tuple[str, str], float]) -> Column:
    """The main text of the HTML in ``source``; empty if there is none or the source is null."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: extract(page, learned) if page else "")

    return extracted(source.cast("string"))


def extract_pages(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with column ``text``, each page's main text, in place of its source.

    A column ``text`` that is there already is replaced; every row keeps its
    place, repeated ones too, and an empty table stays empty.
    """
    text = main_text(F.col(source), learn_weights(pages, source)).alias("text")
    return pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in (source, "text")], text)
