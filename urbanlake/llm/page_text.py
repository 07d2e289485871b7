"""HTML extraction: the main text of a page by rules over its blocks, in two passes.

The first pass decides the clear cases.  Menus, footers, forms, adverts and comments
go by the markup that names them.  Elsewhere long blocks with many stop words are
prose, and blocks full of links are not.  The second pass gives each short, undecided
block the label of its nearest neighbour that was decided by its text, so a heading
follows its paragraphs and a lone word the list of links around it.  There an ``article`` or ``main`` element is one more sign: if
all prose is inside, undecided blocks inside stay unless link lists enclose them, and
those outside go.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm.tables import corpus_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its my not of on or our she so that
the their there they this to was we were which who will with you your
aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich
ihr im ist mit nach nicht noch nur oder sich sie sind so um und von vor war wie wir zu zum zur über
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus
pour qu que qui sa se ses son sont sur un une vous à été
al como con cuando del donde el ella entre era esta este están fue ha hay las lo los me más muy ni no nos o para
pero por porque se si sin sobre su sus también te una y ya yo
""".split())

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre
section summary table tbody tfoot thead title tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED_TAGS = frozenset("""aside audio button canvas dialog fieldset footer head iframe menu nav object select
svg template title video""".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Words in a class, id or role that name a part which is no article text.
DROPPED_NAMES = frozenset("""ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
consent cookie cookies dialog disqus footer form menu modal nav navbar navigation navigation newsletter notice notices
popup promo promotion related reply replies search share sharing sidebar social sponsor sponsored subscribe toolbar
widget""".split())

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
#: Parts of a class name that say what an element has or lacks, not what it is.
MODIFIERS = frozenset("has with no without show hide is".split())
#: Names that also occur on the element around the article, as do forms.  Such an element
#: is the page's main part if it holds more than this share of the text.
MAYBE_MAIN = frozenset("modal search sidebar toolbar widget".split())
MAIN_SHARE = 0.6

NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

LONG_BLOCK = 70
PROSE_STOP_SHARE = 0.15
#: A long block with fewer stop words is no prose; between both shares its neighbours decide.
ODD_STOP_SHARE = 0.07
LINK_SHARE = 0.33


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    dropped: bool = False
    #: Elements around it that may be side parts, as numbers.
    sides: tuple[int, ...] = ()
    in_article: bool = False
    text: str = ""


def _side_names(attributes: str) -> set[str]:
    """The words in an element's names that mark a side part."""
    found = set()
    for match in NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            if words and words[0] not in MODIFIERS:
                found |= DROPPED_NAMES & set(words)
    return found


@dataclass
class Element:
    tag: str = ""
    dropped: bool = False
    sides: tuple[int, ...] = ()
    in_article: bool = False


def blocks_of(page: str) -> list[Block]:
    """The page's blocks with text, in order.  Unclosed elements end with the element
    around them, and a page cut short ends all of them."""
    blocks, block = [], Block()
    stack = [Element()]
    link_level, sides = 0, 0

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            if link_level:
                block.link_chars += len(text.strip())

    def begin() -> None:
        nonlocal block
        blocks.append(block)
        around = stack[-1]
        block = Block(dropped=around.dropped, sides=around.sides, in_article=around.in_article)

    at = 0
    for match in MARKUP.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[3] or match[6] or "").lower()
        if not tag or tag == "wbr":
            continue
        if match[2] or match[5]:
            if tag == "a":
                link_level = 0
            if any(element.tag == tag for element in reversed(stack)):
                before = stack[-1]
                while stack.pop().tag != tag:
                    pass
                link_level = link_level if link_level <= len(stack) else 0
                after = stack[-1]
                if tag in BLOCK_TAGS or (before.dropped, before.sides, before.in_article) != (after.dropped, after.sides, after.in_article):
                    begin()
        elif tag in VOID_TAGS or tag in ("td", "th"):
            block.parts.append(" ")
            if tag == "hr":
                begin()
        elif tag == "a":
            link_level = len(stack)
        else:
            attributes = match[4] or match[7] or ""
            if tag == "p" and stack[-1].tag == "p":
                stack.pop()
                link_level = link_level if link_level <= len(stack) else 0
            around = stack[-1]
            named = "=" in attributes and (tag not in ("html", "body", *ARTICLE_TAGS) or tag == "article" and around.in_article)
            names = _side_names(attributes) if named else set()
            own = tag in DROPPED_TAGS or (tag == "header" and not around.in_article) or bool(names - MAYBE_MAIN)
            side = bool(names) or tag == "form"
            if tag in BLOCK_TAGS or own or side:
                sides += side
                stack.append(Element(tag, around.dropped or own, around.sides + (sides,) * side, around.in_article or tag in ARTICLE_TAGS))
                begin()
    add(page[at:])
    blocks.append(block)
    for found in blocks:
        found.text = " ".join(html.unescape("".join(found.parts)).split())
    return without_sides([found for found in blocks if found.text])


def without_sides(blocks: list[Block]) -> list[Block]:
    """Drop what is inside elements that may be side parts, unless such an element holds
    most of the page's text that is no link."""
    held: dict[int, int] = {}
    total = 0
    for b in blocks:
        plain = 0 if b.dropped else max(len(b.text) - b.link_chars, 0)
        total += plain
        for side in b.sides:
            held[side] = held.get(side, 0) + plain
    for b in blocks:
        b.dropped |= any(held[side] <= MAIN_SHARE * total for side in b.sides)
    return blocks


def stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)


def label(blocks: list[Block]) -> list[bool]:
    """Which blocks are main text.  Where no long block has the stop words of a language
    known here, length and links alone tell prose."""
    stops = [stop_share(b.text) for b in blocks]
    off = [b.dropped or b.link_chars > LINK_SHARE * len(b.text) for b in blocks]
    known_language = any(s >= PROSE_STOP_SHARE and not o and len(b.text) >= LONG_BLOCK for b, s, o in zip(blocks, stops, off))
    labels: list[bool | None] = []
    for b, share, dropped in zip(blocks, stops, off):
        prose = share >= PROSE_STOP_SHARE or not known_language
        if dropped:
            labels.append(False)
        elif len(b.text) >= LONG_BLOCK and (prose or share < ODD_STOP_SHARE and not b.in_article):
            labels.append(prose)
        else:
            labels.append(None)
    decided = [i for i, known in enumerate(labels) if known is not None and not blocks[i].dropped]
    has_article = any(b.in_article and known is not False for b, known in zip(blocks, labels)) and not any(
        known and not b.in_article for b, known in zip(blocks, labels))
    if not decided and not has_article:
        return [known is not False for known in labels]
    final, k = [], 0
    for i, known in enumerate(labels):
        while k + 1 < len(decided) and decided[k + 1] <= i:
            k += 1
        near = decided[max(k - 1, 0):k + 2]
        if known is not None:
            final.append(known)
        elif has_article:
            before = max((j for j in near if j < i), default=None)
            after = min((j for j in near if j > i), default=None)
            enclosed = all(j is not None and blocks[j].in_article and not blocks[j].dropped and not labels[j] for j in (before, after))
            final.append(blocks[i].in_article and not enclosed)
        else:
            final.append(labels[min(near, key=lambda j: (abs(j - i), not labels[j]))])
    return final


def extract(page: str | None) -> str:
    """The main text of one page, its blocks two line ends apart; empty if none."""
    blocks = blocks_of(page or "")
    return "\n\n".join(b.text for b, main in zip(blocks, label(blocks)) if main)


def main_text(page: Column) -> Column:
    def column(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page) for page in pages.to_pylist()], pa.string())

    return F.arrow_udf(column, "string")(page)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page with its main text and the text's length in code points.  A
    null or empty page has an empty text; other columns are ignored."""
    text = pages.select(F.col(id_col), F.col(url_col), main_text(F.col(html_col)).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_pages(corpus_table(spark, data_dir, "pages"))
