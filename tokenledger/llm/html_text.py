"""Main text of web pages, with the templates of their sites removed.

What a site repeats on its pages is not part of any article: each element is hashed with all it
contains, hashes are counted per host, and elements that recur on many pages of a host are deleted.
Plain paragraphs, headings and inline elements inside an article stay, since articles are copied too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.tables import BROADCAST_ROWS, keep
from tokenledger.llm.words import text_column

#: Pages of a host that an element must recur on to be part of its template, and their least share.
MIN_PAGES = 5
MIN_SHARE = 0.02
#: Parts that the pages of each host are dealt into, so that a large host is not read by one task.
HOST_PARTS = 32

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
DROPPED = frozenset(
    "head title script style noscript template nav header footer aside form button select option textarea iframe svg canvas "
    "object audio video dialog menu math".split()
)
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements of running text, which belong to the article even when they recur.
PROSE = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre br hr ul ol li dl dt dd table thead tbody tfoot tr td th caption figure figcaption".split())
ARTICLE = frozenset(["article", "main"])
#: Elements that hold a page or its article as a whole.
WHOLE = ARTICLE | {"", "html", "body"}
#: Words in class, id or role that mark something else than the article.
SIDE_ROLES = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice popup modal overlay newsletter "
    "subscribe signup share sharing social comment comments disqus reply replies sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer header masthead related recommended widget toolbar search login pagination pager skip copyright contentinfo complementary".split()
)
#: Of these, words for what readers and advertisers write; an article that is named like one is not the page's own.
FOREIGN = frozenset("ad ads advert advertisement advertising banner sponsor sponsored promo promotion comment comments disqus reply replies".split())
#: A new start tag of the first kind ends an open element of the second kinds.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
    **dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), {"p"}),
}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|\Z)", re.S)
_ROLE = re.compile(r"(?:\s|^)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ROLE_WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    """An element of a page; its methods do not recurse, so that pages may be nested to any depth."""

    name: str
    side: bool = False
    opens: bool = False  # a form or a part marked by a compound name, which may yet hold the article
    parts: list = field(default_factory=list)  # texts and elements, in page order

    def digest(self, candidates: dict[int, int], in_article: bool = False) -> int:
        """Hash of the element with all it contains.

        Adds the hashes of inner elements that may belong to a template to ``candidates``, by element.
        """
        path = [(self, in_article, [self.name], iter(self.parts))]
        while True:
            element, inside, content, parts = path[-1]
            for part in parts:
                if isinstance(part, str):
                    content.append(" ".join(part.split()))
                else:
                    path.append((part, inside or element.name in ARTICLE, [part.name], iter(part.parts)))
                    break
            else:
                path.pop()
                value = int.from_bytes(blake2b("\n".join(content).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                if len(content) > 1 and element.name not in WHOLE | (PROSE if inside else INLINE):
                    candidates[id(element)] = value
                if not path:
                    return value
                path[-1][2].append(f"<{value}>")

    def find(self, wanted: Callable[[Element], bool], opened: bool = False) -> list[Element]:
        """Outermost wanted elements within this one, leaving out what stands at the side (``opened``: and surely so)."""
        found, ahead = [], [self]
        while ahead:
            element = ahead.pop()
            if element is not self and wanted(element):
                found.append(element)
            else:
                ahead += [part for part in reversed(element.parts) if isinstance(part, Element) and (not part.side or part.opens and (opened or wanted(part)))]
        return found

    def size(self) -> int:
        """Characters of text in the element, wherever they stand."""
        total, ahead = 0, [self]
        while ahead:
            for part in ahead.pop().parts:
                if isinstance(part, str):
                    total += len(part)
                else:
                    ahead.append(part)
        return total

    def write(self, out: list[str], deleted: set[int]) -> None:
        """Append all text but that of side elements and of the elements in ``deleted``."""
        ahead: list[str | Element] = [self]
        while ahead:
            part = ahead.pop()
            if isinstance(part, str):
                out.append(part)
                continue
            if part.name not in INLINE:
                out.append(" ")
                ahead.append(" ")
            ahead += [inner for inner in reversed(part.parts) if isinstance(inner, str) or not (inner.side or id(inner) in deleted)]


def parse(page: str) -> Element:
    """Tree of a page; elements left open are closed where HTML closes them, or at the end."""
    root = Element("")
    path, at = [root], 0
    names: Counter[str] = Counter()  # of open elements, so that tags without a counterpart cost no search

    def close(depth: int) -> None:
        names.subtract(element.name for element in path[depth:])
        del path[depth:]

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            path[-1].parts.append(html.unescape(page[at : tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            for depth in range(len(path) - 1, 0, -1) if names[name] else ():
                if path[depth].name == name:
                    close(depth)
                    break
                if path[depth].name in ARTICLE and name in PROSE:
                    break
            continue
        ended = [other for other in ENDS.get(name, ()) if names[other]]
        while ended and (closing := _open_before(path, ended)):
            close(closing)
        attributes = tag[3] or ""
        values = " ".join(["".join(found) for found in _ROLE.findall(attributes)]).lower() if "=" in attributes else ""
        roles, whole = set(_ROLE_WORD.findall(values)), set(values.split())
        marked = not (FOREIGN if name in ARTICLE else SIDE_ROLES).isdisjoint(whole if name in ARTICLE else roles) and name not in ("html", "body")
        opens = FOREIGN.isdisjoint(roles) and SIDE_ROLES.isdisjoint(whole) and (name == "form" or name not in DROPPED)
        element = Element(name, marked or name in DROPPED, opens and (marked or name == "form"))
        path[-1].parts.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>|\Z", re.I).search(page, at)
            at = end.end()
        elif name not in VOID:
            path.append(element)
            names[name] += 1
    if at < len(page):
        path[-1].parts.append(html.unescape(page[at:]))
    return root


def _open_before(path: list[Element], names) -> int:
    """Depth of the innermost open element with one of the names, if only inline elements are open within it."""
    for depth in range(len(path) - 1, 0, -1):
        if path[depth].name in names:
            return depth
        if path[depth].name not in INLINE:
            return 0
    return 0


def _written(parts: list[Element], deleted: set[int]) -> str:
    out: list[str] = []
    for part in parts:
        part.write(out, deleted)
    return " ".join("".join(out).split())


def main_text(page: Element, deleted: set[int] = frozenset()) -> str:
    """Text of the article, or of the main part or the whole page where none is marked.

    If nearly all text of a page without an article lies in one form, or in one part with a name like
    ``with-sidebar``, that part is the page.
    """
    for opened in (False, True):
        for names in (frozenset(["article"]), ARTICLE):
            if found := page.find(lambda element, names=names: element.name in names, opened):
                return _written(found, deleted)
    text = _written([page], deleted)
    while inner := page.find(lambda element: element.opens):
        page = max(inner, key=Element.size)
        within = _written([page], deleted)
        if within and len(within) <= 10 * len(text):
            break
        text = within or text
    return text


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page: hashes of elements that may belong to a template, and a hash of the main text."""
    for batch in batches:
        digests, articles = [], []
        for text in text_column(batch, "html"):
            page, found = parse(text.as_py()), {}
            page.digest(found)
            digests.append(sorted(set(found.values())))
            articles.append(int.from_bytes(blake2b(main_text(page).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True))
        columns = [batch.column("host"), pa.array(digests, pa.list_(pa.int64())), pa.array(articles, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["host", "elements", "article"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, template in zip(text_column(batch, "html"), batch.column("template"), strict=True):
            page, found = parse(text.as_py()), {}
            known = set(template.as_py() or ())
            if known:
                page.digest(found)
            texts.append(main_text(page, {element for element, digest in found.items() if digest in known}))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    The text is that of the page's article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments, and without elements that recur on at least ``MIN_PAGES`` pages of the host, and
    on ``MIN_SHARE`` of them, around different articles.  Character references are decoded, white space becomes one
    space, and blocks are joined by one space in page order.

    Null and empty pages have an empty text.  Pages without a readable host form one.  Every row gives a row, repeated
    ids and null ids too; other columns are not read.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"),
    )
    elements = keep(rows.select("html", "host").mapInArrow(_elements, "host string, elements array<long>, article long"))
    counted = (
        elements.select("host", "article", F.explode("elements").alias("element"))
        .groupBy("host", "element").agg(F.count_distinct("article").alias("articles"))
    )
    # The share is of the host's different articles, so that copies of one page make no template.
    hosts = elements.groupBy("host").agg(F.count_distinct("article").alias("all"))
    repeated = keep(counted.where(F.col("articles") >= MIN_PAGES).join(hosts, "host").where(F.col("articles") >= MIN_SHARE * F.col("all")))
    templates = repeated.groupBy("host").agg(F.collect_list("element").alias("template"))
    if repeated.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        joined = rows.join(F.broadcast(templates), "host", "left")
    else:  # too many to send everywhere: deal out the pages instead
        templates = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
        joined = rows.join(templates, ["host", "part"], "left")
    texts = joined.select("page_id", "url", "html", "template").mapInArrow(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
