"""Main text of web pages by site style trees.

The pages of one host share templates. Merging their element trees shows, for
every place in a template, how its contents and its layout vary over the pages.
What reads the same on page after page (or is laid out the same and holds
little) is furniture, what differs is content. Importance is measured by
entropy, as below, and branches of low importance are cut from each page.

Elements and class names that declare furniture (``nav``, ``footer``, ``ad`` ...)
are taken at their word, as menus and advertisements vary from page to page too,
unless they only describe the layout around an article. ``article`` and ``main``
only speak for what is inside: a place there is cut once enough pages show that
it repeats. A heading stays with the text below it. Copies of a page count as one page.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.plans.storage import store_once

#: Elements that never hold text of the page.
SILENT = frozenset("head script style noscript template svg iframe object select textarea button".split())
#: Elements around text that isn't the article.
FURNITURE = frozenset("nav header footer aside menu dialog".split())
CONTENT = frozenset(["article", "main"])
#: Words in class names and ids that declare furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe widget".split()
)
#: Those of them that longer names also use for the layout around an article, as in ``sidebar-right`` or ``no-ads``.
LAYOUT_WORDS = frozenset("ad ads banner footer header menu nav navbar navigation sidebar".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: What an element declares about the text inside it, from the most to the least wanted.
ARTICLE, DOUBTFUL_ARTICLE, UNDECLARED, FORM, MAYBE_FURNITURE, SURE_FURNITURE = 2, 1, 0, -1, -2, -3
#: Pages with fully important contents that a place declared as content starts with.
DECLARED_PAGES = 4
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening block of text closes if they are still open.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | {"p"}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>[^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*)>"""
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def declared_role(outside: int, name: str, given: set[str]) -> int:
    """What an element says about its text, from what the element around it says, its name, class names and ids.

    Names such as ``sidebar`` or ``comment-list`` are sure signs of furniture. Others may only
    describe the layout (``sidebar-right``), and a form may wrap the whole page: an article inside still counts.
    """
    if outside == SURE_FURNITURE or name in SILENT or name in FURNITURE:
        return SURE_FURNITURE
    if name in ("html", "body"):
        return UNDECLARED
    if given & FURNITURE_WORDS:
        return SURE_FURNITURE
    if name in CONTENT:
        return DOUBTFUL_ARTICLE if outside in (MAYBE_FURNITURE, DOUBTFUL_ARTICLE) else ARTICLE
    parts = {part for g in given for part in re.split(r"[-_]", g)} & FURNITURE_WORDS
    if parts:
        return MAYBE_FURNITURE if parts <= LAYOUT_WORDS else SURE_FURNITURE
    return FORM if name == "form" and outside != MAYBE_FURNITURE else outside


def read_blocks(page: str | None) -> Iterator[tuple[int, str, str]]:
    """The declared role, place and text of each block of a page, in order.

    A place is the path of elements around the block, each with its class names,
    whose numbers don't count. References are decoded, white space is single and trimmed, empty
    blocks are left out. Markup that is never closed ends where its parent does.
    """
    open_elements: list[tuple[str, str, int]] = []  # name, label, role
    words: list[str] = []
    place, role = "", UNDECLARED

    def block() -> Iterator[tuple[int, str, str]]:
        if text := " ".join(html.unescape("".join(words)).split()):
            yield role, place, text
        words.clear()

    at = 0
    page = page or ""
    for tag in _TAG.finditer(page):
        words.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                words.append(" ")
            continue
        yield from block()
        names = [n for n, _, _ in open_elements]
        if tag["end"]:
            if name in names:
                del open_elements[len(names) - 1 - names[::-1].index(name) :]
        elif name not in VOID:
            if names and names[-1] in PARAGRAPHS:
                open_elements.pop()
            given: dict[str, set[str]] = {"class": set(), "id": set()}
            for kind, *value in _NAMED.findall(tag["attributes"]):
                given[kind.lower()].update("".join(value).lower().split())
            outside = open_elements[-1][2] if open_elements else UNDECLARED
            label = ".".join([name, *sorted({re.sub(r"\d+", "0", c) for c in given["class"]})]).replace(">", "")
            open_elements.append((name, label, declared_role(outside, name, given["class"] | given["id"])))
        place = ">".join(label for _, label, _ in open_elements)
        role = open_elements[-1][2] if open_elements else UNDECLARED
    words.append(page[at:])
    yield from block()


def _features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page and place outside declared furniture: hashes of its texts, and how many blocks it holds (its layout)."""
    for part in parts:
        rows = []
        for host, page in zip(part["host"], part["html"]):
            places: dict[tuple[str, bool], list[int]] = {}
            whole = hashlib.blake2b(digest_size=8)
            for role, place, text in read_blocks(page):
                if role >= UNDECLARED:
                    digest = hashlib.blake2b(f"{place}\n{text}".encode(errors="replace"), digest_size=8).digest()
                    whole.update(digest)
                    places.setdefault((place, role > UNDECLARED), []).append(int.from_bytes(digest, "big", signed=True))
            page_hash = int.from_bytes(whole.digest(), "big", signed=True)
            for (place, declared), texts in places.items():
                rows.append((host, page_hash, place, declared, len(texts), list(set(texts))))
        yield pd.DataFrame(rows, columns=["host", "page", "place", "declared", "blocks", "texts"])


def place_importance(pages: DataFrame, layout_weight: float = 0.1) -> DataFrame:
    """``host``, ``place`` and ``importance`` (0 to 1) of every place of the merged trees outside declared furniture.

    With m different pages showing a place, a text on k of them has entropy log k / log m;
    the place's content is as important as its texts' mean entropy is far from
    1. Its layout is as important as the entropy of its block counts, to base m.
    A place on a single page is fully important, and one declared as content
    counts as if DECLARED_PAGES more pages had shown it to be.
    """
    schema = "host string, page long, place string, declared boolean, blocks long, texts array<long>"
    different = pages.select("host", "html").mapInPandas(_features, schema).dropDuplicates(["host", "page", "place"])
    feature = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    features = F.concat(F.array(feature("layout", F.col("blocks"))), F.transform("texts", lambda text: feature("text", text)))
    counted = (
        different.select("host", "place", "declared", F.inline(features))
        .groupBy("host", "place", "declared", "kind", "value")
        .agg(F.count("*").alias("k"))
    )
    layout, text = F.col("kind") == "layout", F.col("kind") == "text"
    summed = counted.groupBy("host", "place", "declared").agg(
        F.sum(F.when(layout, F.col("k"))).alias("m"),
        F.sum(F.when(layout, F.col("k") * F.ln("k"))).alias("k_ln_k"),
        F.avg(F.when(text, F.ln("k"))).alias("ln_k"),
    )
    ln_m = F.ln("m")
    content = 1 - F.col("ln_k") / ln_m
    variety = (ln_m - F.col("k_ln_k") / F.col("m")) / ln_m
    measured = F.when(F.col("m") == 1, 1.0).otherwise((1 - layout_weight) * content + layout_weight * variety)
    m = F.col("m")
    importance = F.when(F.col("declared"), (m * measured + DECLARED_PAGES) / (m + DECLARED_PAGES)).otherwise(measured)
    return summed.select("host", "place", importance.alias("importance"))


def page_text(page: str | None, cut: frozenset[str]) -> str:
    """The blocks of a page outside furniture and outside the places in ``cut``, one per line.

    If the page declares an article, only what is inside it counts. A heading is cut
    only with all text up to the next one. An article of which nothing would be left stays whole.
    """
    blocks = list(read_blocks(page))
    best = max((role for role, _, _ in blocks), default=UNDECLARED)
    if best < FORM:
        return ""
    wanted = [(place, text) for role, place, text in blocks if role == best]
    kept, introduces = [], False
    for place, text in reversed(wanted):
        heading = place.rpartition(">")[2].partition(".")[0] in HEADINGS
        stays = place not in cut or heading and introduces
        introduces = not heading and (stays or introduces)
        if stays:
            kept.append(text)
    return "\n".join(reversed(kept) if kept or best <= UNDECLARED else [text for _, text in wanted])


def _extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        part["text"] = [
            page_text(page, frozenset() if cut is None else frozenset(cut)) for page, cut in zip(part["html"], part["cut"])
        ]
        yield part[["page_id", "url", "text"]]


def main_texts(pages: DataFrame, least_importance: float = 0.3) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (with ``html``).

    Places whose importance on their host is below ``least_importance`` are cut.
    Empty or NULL pages have an empty text; pages without a host in their URL
    form one site.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    # Stored, so that Spark knows how small this is and leaves the pages where they are.
    cuts = store_once(
        place_importance(pages)
        .filter(F.col("importance") < least_importance)
        .groupBy("host")
        .agg(F.collect_set("place").alias("cut"))
    )
    return (
        pages.join(cuts, "host", "left")
        .select("page_id", "url", "html", "cut")
        .mapInPandas(_extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
    )
