"""Extract the main text of web pages by the template that pages of a host share.

Pages of a host come from one template, so its tokens - the elements that structure a page, named
by their path, and the words of each line in them - occur equally often in each page. Tokens with
the same vector of occurrences over all pages of the host form an equivalence class. Classes are
nested by their paths into the template: a line that occurs exactly as often as an element around
it, page by page, belongs to the template like that element. All other lines fill the template's
slots. They are the article, in the order of the page, without what menus, adverts and the like
hold. A line counts as a whole: words that recur within a line of an article stay.

A vector is never gathered: each page adds a hash to its tokens' sums, and equal sums stand for
equal vectors. So a host with a third of all pages is counted in many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from html import unescape
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.llm.storage import stored

TAGS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*>|<(/?)([a-z][\w:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)""",
    re.S | re.I,
)
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Elements that lie within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that hold a line or a paragraph. Their end tags are often missing.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption hr pre blockquote address summary".split())
NO_CONTENT = frozenset("area base col embed input link meta param source track".split())
#: Elements, and words in the class, id or role of others, that are no part of an article.
APART = frozenset("head nav menu header footer aside form button select dialog".split())
APART_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer form header login masthead menu nav navbar navigation newsletter notice notices popup promo "
    "related respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Elements that hold an article or a whole page, whatever their class says.
WHOLE = frozenset("html body main article".split())
#: A template token occurs in at least this share of a host's pages, a line of it in so many pages at least.
FREQUENT, LEAST_PAGES = 0.5, 3
#: Tokens that a task sums up before it passes them on.
HELD_TOKENS = 200_000

_TOKENS = pa.schema(
    [("host", pa.string()), ("path", pa.string()), ("line", pa.int64()), ("pages", pa.int64()), ("times", pa.int64()),
     ("vector", pa.decimal128(38, 0)), ("chars", pa.int64())]
)
_TOKENS_SQL = "host string, path string, line bigint, pages bigint, times bigint, vector decimal(38,0), chars bigint"


def host_of(url: str | None) -> str:
    """The host of an address in lower case; empty if there is none."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


@dataclass
class Page:
    """The lines of a page, each with the path of the element around it, and how often elements occur."""

    lines: list[tuple[str, str]] = field(default_factory=list)
    times: dict[str, int] = field(default_factory=lambda: defaultdict(int))


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name in paths, and whether its class, id or role says that it is no part of an article."""
    if not attributes or "=" not in attributes:
        return tag, False
    named = [" ".join(found).strip().lower() for found in CLASSES.findall(attributes)]
    words = {word for name in named for word in re.split(r"[\s_-]+", name)}
    label = f"{tag}.{named[0].split()[0]}" if named and named[0] else tag
    return label, tag not in WHOLE and bool(words & APART_WORDS)


def parse(html: str | None) -> Page:
    """Read a page, however broken its markup. Elements that are no part of an article are left out.

    An element that holds most of the page's text is not left out for its class, id or role, as
    these often tell what a wrapper has besides the article, unless an article stands beside it.
    """
    html, page, at = html or "", Page(), 0
    elements: list[tuple[int, str, bool]] = [(0, "", False)]  # parent, path, named as apart
    open_elements: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, number, apart by its tag
    number, apart = 0, False
    articles: list[int] = []
    page.times[""] = 1
    line: list[str] = []
    lines: list[tuple[int, str]] = []

    def end_line() -> None:
        if line:
            text = " ".join(unescape("".join(line)).split())
            line.clear()
            if text and not apart:
                lines.append((number, text))

    for found in TAGS.finditer(html):
        if not apart and found.start() > at:
            line.append(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                line.append(" ")
            continue
        end_line()
        if tag in LINES or tag in NO_CONTENT:
            continue
        if not found[2]:
            label, named = _label(tag, found[4])
            path = f"{elements[number][1]}/{label}"
            elements.append((number, path, named))
            number, apart = len(elements) - 1, apart or tag in APART
            if tag in ("article", "main"):
                articles.append(number)
            open_elements.append((tag, number, apart))
            page.times[path] += 1
        elif any(tag == element[0] for element in open_elements):
            while open_elements.pop()[0] != tag:
                pass
            _, number, apart = open_elements[-1]
    if not apart:
        line.append(html[at:])
    end_line()

    chars = [0] * len(elements)
    for number, text in lines:
        chars[number] += len(text)
    for number in range(len(elements) - 1, 0, -1):
        chars[elements[number][0]] += chars[number]

    def outer(number: int) -> set[int]:
        found = {number}
        while number:
            number = elements[number][0]
            found.add(number)
        return found

    def wraps_article(number: int) -> bool:
        if 2 * chars[number] <= chars[0]:
            return False
        return not any(chars[other] and other not in outer(number) and number not in outer(other) for other in articles)

    left_out = [False]
    for number, (parent, _, named) in enumerate(elements[1:], 1):
        left_out.append(left_out[parent] or (named and not wraps_article(number)))
    page.lines = [(elements[number][1], text) for number, text in lines if not left_out[number]]
    return page


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def line_key(path: str, text: str) -> int:
    """Names a line by its words and the element around it; never 0, which stands for the element itself."""
    return _hash(f"{path} {text}") or 1


def _token_rows(sums: dict[tuple[str, str, int], list[int]]) -> pa.RecordBatch:
    rows = [(*token, pages, times, Decimal(vector), chars) for token, (pages, times, vector, chars) in sums.items()]
    columns = zip(*rows, strict=True) if rows else [[] for _ in _TOKENS]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind.type) for column, kind in zip(columns, _TOKENS, strict=True)], schema=_TOKENS
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of elements and lines, summed over pages of a host in this task."""
    sums: dict[tuple[str, str, int], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for batch in batches:
        for page_id, url, html in zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html")), strict=True):
            page, host = parse(html), host_of(url)
            key = _hash(f"{page_id} {url}")
            chars: dict[tuple[str, int], int] = defaultdict(int)
            times = {(path, 0): count for path, count in page.times.items()}
            for path, text in page.lines:
                token = path, line_key(path, text)
                times[token] = times.get(token, 0) + 1
                chars[token] += len(text)
                chars[path, 0] += len(text)
            for token, count in times.items():
                total = sums[host, *token]
                total[0] += 1
                total[1] += count
                total[2] += key * count
                total[3] += chars.get(token, 0)
            if len(sums) > HELD_TOKENS:
                yield _token_rows(sums)
                sums.clear()
    yield _token_rows(sums)


def around(path: str) -> Iterator[str]:
    """The path and those of all elements around it, from the inside."""
    while path:
        yield path
        path = path.rpartition("/")[0]
    yield ""


def template_lines(tokens: list[dict]) -> tuple[str, list[int]]:
    """The innermost element around all slots with text, and the keys of the template's lines.

    Takes the frequent tokens of a host, with their equivalence class as ``vector``. If nothing
    but the template would be left of the host, its pages are copies and no line is taken for it.
    """
    elements = {token["path"]: token for token in tokens if not token["line"]}
    chars = {path: token["chars"] for path, token in elements.items()}
    fixed = []
    for token in tokens:
        inside = (elements[path]["vector"] for path in around(token["path"]) if path in elements)
        if token["line"] and token["vector"] in inside:
            fixed.append(token)
    if sum(token["chars"] for token in fixed) < elements[""]["all_chars"]:
        for token in fixed:
            chars[token["path"]] = chars.get(token["path"], 0) - token["chars"]
    else:
        fixed = []
    left = elements[""]["all_chars"] - sum(token["chars"] for token in fixed)
    held: dict[str, int] = defaultdict(int)
    for path, count in chars.items():
        for outer in around(path):
            held[outer] += count
    slot = max((path for path in held if path in elements and held[path] == left and left), key=lambda path: path.count("/"), default="")
    return slot, [token["line"] for token in fixed]


def _template(tokens: pa.Table) -> pa.Table:
    slot, lines = template_lines(tokens.to_pylist())
    return pa.table(
        {"host": [tokens["host"][0].as_py()], "slot": [slot], "template": pa.array([lines], pa.list_(pa.int64()))}
    )


def page_templates(pages: DataFrame) -> DataFrame:
    """For each ``host`` of the pages, the lines of its ``template`` and the path of the ``slot`` around all else."""
    rows = pages.select(F.col("page_id").cast("string"), F.col("url").cast("string"), F.col("html").cast("string"))
    counts = rows.mapInArrow(_count_tokens, _TOKENS_SQL).groupBy("host", "path", "line")
    counts = counts.agg(
        F.sum("pages").alias("pages"), F.sum("times").alias("times"), F.sum("vector").cast("string").alias("vector"), F.sum("chars").alias("chars")
    )
    tokens = stored(counts.where(f"line = 0 or pages >= {LEAST_PAGES}"), "page-tokens")
    total = tokens.where("line = 0").groupBy("host").agg(F.max("pages").alias("all_pages"), F.sum("chars").alias("all_chars"))
    frequent = tokens.join(total, "host").where(F.col("pages") >= FREQUENT * F.col("all_pages"))
    frequent = frequent.select("host", "path", "line", "vector", "chars", "all_chars")  # at most twice the tokens of a page
    return stored(frequent.groupBy("host").applyInArrow(_template, "host string, slot string, template array<bigint>"), "page-templates")


@F.arrow_udf(StringType())
def _host(urls: pa.Array) -> pa.Array:
    return pa.array([host_of(url.as_py()) for url in urls], pa.string())


def _extract(templates: pa.Array, pages: pa.Array) -> pa.Array:
    texts = []
    for template, html in zip(templates, pages, strict=True):
        fixed = set(template.as_py() or ())
        texts.append("\n".join(text for path, text in parse(html.as_py()).lines if not fixed or line_key(path, text) not in fixed))
    return pa.array(texts, pa.string())


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Takes ``page_id``, ``url`` and ``html`` of ``pages``; other columns are ignored. Returns
    ``page_id``, ``url``, ``text`` (lines of the article, joined by a line feed) and ``slot``, the
    path of the innermost template element around all articles of the host. Text outside of it, in
    elements that few pages have, is kept too. Null and empty pages give an empty text. Pages
    without a readable address share one template; equal rows are extracted each on their own.
    """
    rows = pages.select("page_id", "url", "html", _host(F.col("url").cast("string")).alias("host"))
    rows = rows.join(page_templates(pages), "host", "left").withColumn("slot", F.coalesce("slot", F.lit("")))
    extract = F.arrow_udf(_extract, "string")
    return rows.select("page_id", "url", extract("template", F.col("html").cast("string")).alias("text"), "slot")
