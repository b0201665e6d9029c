"""Main text of web pages by two passes over their blocks.

The first pass classifies each block by its length, its share of function words
and its share of link text.  Blocks too short to tell stay open; in the second
pass they take the label of the nearest decided neighbours.  Menus, footers,
forms, adverts, notices and comments are known by their elements and left out
beforehand, and where a page marks its article, nothing outside it is text.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from aidledger.llm.common import add_columns

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is was for that it on with as are be by at from this or an not "
    "le la les de des du un une et est en que qui dans pour par sur au avec pas "
    "der die das und ist von mit den dem ein eine zu auf für nicht als auch im "
    "el los las una y que se del por con para su no es al lo como más".split()
)
# Elements whose content is never shown as text.
HIDDEN = frozenset("head title script style noscript template svg math iframe object canvas audio video map select textarea datalist".split())
# Elements around the text, and words in class, id or role that say the same.
AROUND = frozenset("nav header footer aside form menu dialog button".split())
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disclaimer footer header login masthead menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul aside menu dialog".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = ("article", "main")

RAW = "script|style|textarea|title|noscript|iframe"
# A quoted value begins after an equals sign only; quotes elsewhere are letters like others.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TAG_NAME = r"[a-zA-Z][^\s/>]*+"
PART = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<(/?)({TAG_NAME})({ATTRIBUTES})>|<(/?)({TAG_NAME})([^>]*+)>|<[!?/][^>]*+>|[^<]++|<""",
    re.DOTALL | re.IGNORECASE,
)
PLAIN = re.compile(".+", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Za-z][a-z]*")

LONG_BLOCK = 70
STOP_SHARE = 0.2
LINK_SHARE = 0.5


def around(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds something other than the main text."""
    if name in AROUND and not (in_main and name == "header"):
        return True
    if not attributes or name in ("html", "body", *MAIN) and "comment" not in attributes.lower():
        return False
    values = (v for found in NAMED.findall(attributes) for v in found if v)
    return any(w.lower() in AROUND_WORDS for v in values for w in NAME_WORD.findall(v))


def page_blocks(html: str) -> list[tuple[str, int, bool]]:
    """Blocks in page order: text, characters of link text, inside a marked article or not."""
    blocks: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    links = main = anchors = depth = 0
    left_out = ""

    def close() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, links, main > 0))
        parts.clear()
        links = 0

    # Behind the last `>` no tag can end any more, so all of it is text.
    tagged = html.rfind(">") + 1
    for part in chain(PART.finditer(html, 0, tagged), PLAIN.finditer(html, tagged)):
        name = part.re is PART and (part[3] or part[6])
        end, attributes = (part[2] or part[5], part[4] or part[7] or "") if name else ("", "")
        if not name:
            piece = part[0]
            if not left_out and (piece[0] != "<" or piece == "<" or part.re is PLAIN):
                parts.append(piece)
                links += len(piece.strip()) if anchors else 0
            continue
        name = name.lower()
        if left_out:
            if name == left_out and not attributes.endswith("/"):
                depth += -1 if end else 1
                left_out = left_out if depth else ""
                continue
            # An article cannot stand inside a menu or an advert: that one was never closed.
            if name not in MAIN or end or "comment" in attributes.lower() or left_out in MAIN:
                continue
            left_out, depth = "", 0
        if name == "br":
            parts.append("\n")
        elif name == "a":
            anchors = 0 if end else 1
        if name in BLOCKS:
            close()
        if name in MAIN and end:
            main = max(0, main - 1)
        elif not end and name not in EMPTY and (name in HIDDEN or around(name, attributes, main > 0)):
            close()
            left_out, depth = name, 1
        elif name in MAIN:
            main += 1
    close()
    return blocks


def decide(text: str, links: int) -> bool | None:
    """First pass: text, not text, or open."""
    if links > LINK_SHARE * len(text):
        return False
    if len(text) < LONG_BLOCK:
        return None
    words = text.lower().split()
    known = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)
    return True if known >= STOP_SHARE * len(words) else None


def main_text(html: str | None) -> str:
    """The blocks of the main text, two line ends between them."""
    blocks = page_blocks(html or "")
    marked = [b for b in blocks if b[2]]
    labels = [decide(text, links) for text, links, _ in marked or blocks]
    if marked:
        # Inside an article a link can be a paragraph of its own.
        labels = [label or None for label in labels]
    # The borders of a marked article count as text, those of a page as not,
    # unless no block of it could be told by its words: then all but lists of links is text.
    border = bool(marked) or True not in labels
    before, distance = [], (border, 0)
    for label in labels:
        distance = (label, 0) if label is not None else (distance[0], distance[1] + 1)
        before.append(distance)
    kept, distance = [], (border, 0)
    for (text, _, _), label, earlier in zip(reversed(marked or blocks), reversed(labels), reversed(before), strict=True):
        distance = (label, 0) if label is not None else (distance[0], distance[1] + 1)
        nearest = earlier[0] or distance[0] if earlier[1] == distance[1] else min(earlier, distance, key=lambda x: x[1])[0]
        if nearest:
            kept.append(text)
    return "\n\n".join(reversed(kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `text` (main text; empty if there is none) and `n_chars` (its code points) to pages with `html`.

    Null html counts as empty.  Columns called `text` or `n_chars` are replaced.
    """

    def apply(pages: list) -> list[pa.Array]:
        texts = [main_text(html) for html in pages]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_columns(pages, "html", [StructField("text", StringType()), StructField("n_chars", LongType())], lambda: apply)
