"""Main text of web pages, by two passes over their text blocks.

The first pass labels each block by where it stands, its length, its share of link text
and its share of stop words. Short blocks tell too little; the second pass gives them the
label of their nearest decided neighbours. Parts that are never article text, such as
menus, forms or reader comments, are known by their elements and class names.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType

from huddle.llm.batches import by_bytes, columns_of, schema_like

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their they
this to was we were which who will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour qu que qui sa
se ses son sont sur un une vous
aber als am auch auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im in ist mit nicht
oder sich sie sind und von war wie wir zu zum zur
al como con de del el ella en es esta este fue ha la las lo los más no o para pero por que se sin sobre su sus un una y
""".split())

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
NEVER = frozenset("aside button dialog fieldset footer label menu nav".split())
#: Words in class names, ids and roles of parts that are not the article.
NEVER_NAMED = frozenset("""ad ads adslot advert advertisement adverts alert banner breadcrumb breadcrumbs captcha comment comments complementary consent
cookie cookies copyright dialog disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification pager
pagination popup promo promoted recommended related replies respond search share sharing sidebar signup social sponsor sponsored
subscribe toolbar widget""".split())
#: Words that can stand beside those; with any other, as in "has-sidebar", a name tells about something else.
BESIDE = frozenset("""area article articles bar block body bottom box button buttons container div entry form global group icons inner item items
left link links list main message panel post posts primary right section secondary site text title top user wrap wrapper""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|select|iframe|object|svg|math|title)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?:/>|>.*?(?:</(?P=raw)\s*>|\Z))
    |<(?P<control>button|label)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?</(?P=control)\s*>
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?/a-z][^>]*+>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

LONG, SHORT = 200, 70  # characters
LINKED, LINKED_IN_ARTICLE = 0.2, 0.5  # share of link text
MANY_STOPS = 0.32  # share of stop words


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    never: bool  # in a part that is never article text
    article: int  # number of the article element around it, 0 outside
    heading: bool
    form: int  # number of the form around it, 0 outside and where the form holds an article element
    apart: int  # number of the article element around it that stands in a part named as no article, else 0

    @property
    def weight(self) -> int:
        """Characters, if the block is long and has few links."""
        size = len(self.text)
        return size if size >= SHORT and self.linked <= LINKED * size else 0


@dataclass
class _Place:
    """An open element."""

    name: str
    never: bool
    barred: bool  # never, and articles inside are no exception
    article: int
    form: int
    apart: int


def _named_never(rest: str) -> bool:
    """Whether a whole class name, id or role says that the part is not the article."""
    for m in NAMED.finditer(rest):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if not NEVER_NAMED.isdisjoint(words) and words <= NEVER_NAMED | BESIDE:
                return True
    return False


@dataclass
class _Reader:
    places: list[_Place] = field(default_factory=lambda: [_Place("", False, False, 0, 0, 0)])
    blocks: list[Block] = field(default_factory=list)
    runs: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    heading: bool = False
    parts: int = 0
    page_forms: set[int] = field(default_factory=set)  # forms that hold an article element

    def close_block(self) -> None:
        if self.runs and (text := " ".join(unescape("".join(self.runs)).split())):
            place = self.places[-1]
            self.blocks.append(Block(text, self.linked, place.never, place.article, self.heading, place.form, place.apart))
        self.runs, self.linked = [], 0

    def text(self, run: str) -> None:
        self.runs.append(run)
        if self.links:
            self.linked += len(run.strip())

    def open(self, name: str, rest: str) -> None:
        if name == "a":
            self.links = 1  # links do not nest
        elif name == "br":
            self.runs.append(" ")
        if name in BLOCKS:
            self.close_block()
            self.heading = name[0] == "h" and name[1:].isdigit()
        if name in VOID or rest.endswith("/") or name not in BLOCKS | NEVER:
            return
        above = self.places[-1]
        place = _Place(name, above.never, above.barred, above.article, above.form, above.apart)
        self.parts += 1
        named = bool(rest) and _named_never(rest)
        if name in ("article", "main"):
            place.article = above.article or self.parts
            if above.form:
                self.page_forms.add(above.form)
            if above.never and not above.barred and not named:
                place.never, place.apart = False, self.parts
        elif name in NEVER or (name == "header" and not above.article):
            place.never = place.barred = True
        elif name not in ("body", "html"):  # names on the whole page say nothing
            place.never = above.never or named
            if name == "form":
                place.form = self.parts
        self.places.append(place)

    def close(self, name: str) -> None:
        if name == "a":
            self.links = 0
        if name in BLOCKS:
            self.close_block()
            self.heading = False
        for k in range(len(self.places) - 1, 0, -1):
            if self.places[k].name == name:
                del self.places[k:]
                break
            # An end tag does not reach out of the larger part that it stands in.
            if name in ("p", "li", "td", "th", "tr", "dd", "dt") and self.places[k].name in ("article", "main", "div", "section", "body", "table"):
                break


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order, white space made single."""
    reader, at = _Reader(), 0
    for tag in TAG.finditer(html):
        if tag.start() > at:
            reader.text(html[at:tag.start()])
        at = tag.end()
        if name := (tag["name"] or "").lower():
            if name == "p" and reader.places[-1].name == "p":
                reader.close("p")  # a paragraph ends where the next begins
            reader.close(name) if tag["end"] else reader.open(name, tag["rest"])
    reader.text(html[at:])
    reader.close_block()
    for block in reader.blocks:
        if block.form in reader.page_forms:
            block.form = 0
    return reader.blocks


def _first_label(block: Block) -> bool | None:
    """True for article text, False for anything else, None where the block alone does not tell."""
    size = len(block.text)
    if block.never:
        return False
    if block.article:
        if block.linked > LINKED_IN_ARTICLE * size:
            return None if size < SHORT else False
        return None if size < SHORT else True
    if block.linked > LINKED * size:
        return False
    if size < SHORT:
        return None
    words = re.findall(r"[^\W\d_]+", block.text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
    if stops >= MANY_STOPS and size >= LONG:
        return True
    return None  # names, numbers and other languages have few stop words too


def _label_without_stop_words(blocks: list[Block], labels: list[bool | None]) -> None:
    """Make undecided blocks article text where they hold most of the page's text.

    Stop words tell nothing about such a page: it is in a language without a list, full of
    names and numbers, or made of many small paragraphs.
    """
    undecided = [k for k, b in enumerate(blocks) if labels[k] is None and not b.article and len(b.text) >= SHORT]
    known = sum(len(b.text) for b, label in zip(blocks, labels) if label)
    if sum(len(blocks[k].text) for k in undecided) > known:
        for k in undecided:
            labels[k] = True


def _without_side_parts(blocks: list[Block]) -> list[Block]:
    """Leave out what is never article text.

    A form is left out unless it holds more text than the page has outside of it: then it
    stands around the page. So is an article element in a part named as no article, such as
    a reader's comment, unless it holds as much text as the rest.
    """
    blocks = [b for b in blocks if not b.never]
    forms, apart = Counter(), Counter()
    for b in blocks:
        forms[b.form] += b.weight
    blocks = [b for b in blocks if not b.form or 2 * forms[b.form] > forms.total()]
    for b in blocks:
        apart[b.apart] += b.weight
    return [b for b in blocks if not b.apart or apart[b.apart] >= apart[0]]


def _nearest_decided(blocks: list[Block], labels: list[bool | None]) -> list[tuple[bool | None, float]]:
    """For each block the last label before it in the same article, and how many blocks away it is."""
    found, last, away = [], None, inf
    for k, label in enumerate(labels):
        if k and blocks[k].article != blocks[k - 1].article:
            last, away = None, inf
        away += 1
        found.append((last, away))
        if label is not None:
            last, away = label, 0
    return found


def main_text(html: str) -> str:
    """The article's blocks in page order, one per line; empty if the page has none.

    Where the page marks its article, blocks outside of it are left out, and the text
    inside it counts unless it is mostly links or stands in a part that is never article.
    Marks around the lesser part of the text, such as teasers of other articles, are ignored.
    """
    blocks = _without_side_parts(blocks_of(html))
    marked = [b for b in blocks if b.article]
    if marked and 2 * sum(b.weight for b in marked) >= sum(b.weight for b in blocks):
        blocks = marked
    else:
        for b in blocks:
            b.article = 0
    labels = [_first_label(b) for b in blocks]
    _label_without_stop_words(blocks, labels)
    before, after = _nearest_decided(blocks, labels), _nearest_decided(blocks[::-1], labels[::-1])[::-1]
    kept = []
    for block, label, (left, to_left), (right, to_right) in zip(blocks, labels, before, after):
        if label is None:
            if block.article:  # no neighbour says otherwise: it is the article's own text
                label = left is not False or right is not False
            elif block.heading:  # belongs to what follows, unless the text before is nearer
                label = bool(right or (left and to_left < to_right))
            elif len(block.text) >= SHORT:
                label = bool(left or right)
            else:
                label = bool((left and to_left <= to_right) or (right and to_right <= to_left))
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Columns (``id_col``, text, n_chars) for every row; a null page is an empty one."""
    def run(batches):
        for batch in by_bytes(batches, 1):
            texts = [main_text(h or "") for h in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                             [id_col, "text", "n_chars"])

    return columns_of(pages, id_col, html_col).mapInArrow(run, schema_like(pages, id_col, text=StringType(), n_chars=LongType()))
