"""Extract the main text of web pages as their best contiguous region.

Words score positive and tags negative: a tag costs its penalty where it
stands, and again on each word inside it. One linear scan finds the stretch
with the largest sum. Penalties are learned from labelled pages, those that
mark their content as one ``article`` or ``main`` element, by how much of the
text inside each tag or class lies outside the content. Elements around the
content cost nothing. Asides, such as menus and adverts, are known by their tag
or a whole class name; they count nothing and are left out, so that they don't
part what stands before and after them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.text import pieces
from forecourt.sources.tables import read_table

_TOKEN = regex.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | <[!?/a-z][^>]*(?:>|\Z)
    | (?P<text>[^<]+|<)""",
    regex.X | regex.S | regex.I,
)
_NAMES = regex.compile(r"""(?<![\w-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", regex.I)
_CONTENT = regex.compile(r"<(article|main)\b", regex.I)
#: Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that don't interrupt the text around them.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Tags, roles and class names that hold no main text.
_ASIDE = set("ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies footer form header menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe widget".split())
#: An article's own header holds its title.
_ASIDE_WITHIN = _ASIDE - {"header"}
#: Stands for text outside the content element of a page that has one.
_OUTSIDE = "outside"
_PRIOR = 20


def _aside(names: list[str], known: set[str]) -> bool:
    """Whether a name is known, or made of known ones alone, such as ``cookie-banner``."""
    return any(n in known or known.issuperset(regex.split("[-_]+", n)) for n in names)


def _walk(html: str) -> Iterator[tuple[str, list[str], str]]:
    """The page's parts in order: ("open" or "close", names, tag) and ("text", [], text)."""
    stack: list[tuple[str, list[str]]] = []
    depth: Counter[str] = Counter()
    for m in _TOKEN.finditer(html):
        if m["text"]:
            yield "text", [], m["text"]
        elif m["name"]:
            tag = m["name"].lower()
            if m["close"]:
                while depth[tag]:
                    top, names = stack.pop()
                    depth[top] -= 1
                    yield "close", names, top
                    if top == tag:
                        break
            elif tag in _VOID or m["attributes"].endswith("/"):
                yield "open", [], tag
                yield "close", [], tag
            else:
                if tag in ("p", "li") and stack and stack[-1][0] == tag:  # the last one ends here
                    depth[tag] -= 1
                    yield "close", stack.pop()[1], tag
                values = "".join(" " + "".join(v) for v in _NAMES.findall(m["attributes"])) if m["attributes"] else ""
                names = list(dict.fromkeys([tag, *values.lower().split()]))
                stack.append((tag, names))
                depth[tag] += 1
                yield "open", names, tag


def _content(html: str) -> str | None:
    """The element that marks the page's content, if it has just one."""
    found = [m.lower() for m in _CONTENT.findall(html)]
    return next((tag for tag in ("article", "main") if found.count(tag) == 1), None)


def _around(html: str, label: str | None) -> set[int]:
    """Which elements, counted as they open, hold the content: all around a marked one, else forms with most of the page's words."""
    if label is None and "<form" not in html.lower():
        return set()
    stack: list[int] = []
    forms: dict[int, int] = {}
    opened = words = 0
    for kind, _, part in _walk(html):
        if kind == "open":
            if part == label:
                return set(stack)
            stack.append(opened)
            if part == "form":
                forms[opened] = -words
            opened += 1
        elif kind == "close":
            if part == "form":
                forms[stack[-1]] += words
            stack.pop()
        else:
            words += len(part.split())
    for i in stack:  # never closed
        if i in forms:
            forms[i] += words
    return {i for i, n in forms.items() if 2 * n > words}


def _placed(html: str, label: str | None) -> Iterator[tuple[str, list[str], str, str]]:
    """The page's parts, each with its place: "content", "aside" (within the content or not) or "outside".

    The page's root and the elements around the content have no names.
    """
    around = _around(html, label)
    stack: list[list[str]] = []
    opened = content = aside = 0
    for kind, names, part in _walk(html):
        if kind == "open":
            stack.append([] if opened in around or part in ("html", "body") else names)
            opened += 1
            if part == label:
                content = len(stack)
            elif not aside and _aside(stack[-1], _ASIDE_WITHIN if content else _ASIDE):
                aside = len(stack)
        place = "aside" if aside else "content" if content else "outside"
        if kind == "text":
            yield kind, names, part, place
            continue
        yield kind, stack[-1], part, place
        if kind == "close":
            content, aside = (0 if at == len(stack) else at for at in (content, aside))
            stack.pop()


def count_names(html: str, inside: Counter[str], outside: Counter[str]) -> None:
    """Count the words under each tag and class of a labelled page, inside and outside its content."""
    label = _content(html)
    if label is None:
        return
    names: Counter[str] = Counter()
    for kind, own, part, place in _placed(html, label):
        if kind == "open":
            names.update(own)
        elif kind == "close":
            names.subtract(own)
        elif n := len(part.split()):
            if place != "aside":  # else the aside alone is why
                into = inside if place == "content" else outside
                for name in [k for k, v in names.items() if v] + ([_OUTSIDE] if place == "outside" else []):
                    into[name] += n


def best_region(scores: list[float]) -> tuple[int, int]:
    """Where the stretch with the largest sum above 0 begins and ends; the first of equal ones."""
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            total, start = 0.0, i
        elif total > best:
            best, region = total, (start, i)
    return region


def main_text(html: str, penalties: dict[str, float]) -> str:
    """The text of the page's best region, each block's white space as one space; "" if no word scores."""
    marked = _content(html)
    parts: list[str] = []
    scores: list[float] = []
    charge = 0.0
    outside = penalties[_OUTSIDE] if marked else 0.0
    for kind, names, part, place in _placed(html, marked):
        if kind == "text":
            worth = {"content": 1.0, "aside": 0.0}.get(place, 1 - charge - outside)
            scores.append(worth * len(part.split()))
            parts.append(part if worth > 0 else " ")
        else:
            cost = sum(penalties.get(n, 0.0) for n in names) if place == "outside" else 0.0
            charge += cost if kind == "open" else -cost
            scores.append(-cost)
            parts.append("" if part in _INLINE else " ")
    return " ".join(unescape("".join(parts[slice(*best_region(scores))])).split())


def learn_penalties(pages: DataFrame, sample: int = 5000) -> dict[str, float]:
    """Penalties of tags and classes from about ``sample`` of the labelled pages."""
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)\\b")).select("page_id", F.col("html").cast("string"))
    share = min(1.0, sample / max(1, labelled.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside: Counter[str] = Counter()
        outside: Counter[str] = Counter()
        for batch in pieces(batches, "html"):
            for html in batch.column("html").to_pylist():
                count_names(html, inside, outside)
        names = sorted(inside.keys() | outside.keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (inside, outside))], ["name", "inside", "outside"])

    chosen = labelled.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = chosen.mapInArrow(run, "name string, inside long, outside long").groupBy("name").agg(F.sum("inside"), F.sum("outside")).where(F.col("sum(inside)") + F.col("sum(outside)") >= _PRIOR)
    found = {_OUTSIDE: 2.0 * _PRIOR / (_PRIOR + 1)}
    for name, inside, outside in counts.collect():
        share = outside / (inside + outside + _PRIOR)
        found[name] = 2 * share if share > 0.5 else 0.0
    return found


def extract(pages: DataFrame, penalties: dict[str, float]) -> DataFrame:
    """``pages`` with ``text``, the main text of each whole ``html``; a column of that name is replaced.

    Null, empty and wordless pages give an empty text. Broken markup is read
    as far as it goes: an element without an end reaches to that of its
    parent.
    """
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = [main_text(html or "", penalties) for html in batch.column("html").to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(run, f"{columns}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages, learn_penalties(pages)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
