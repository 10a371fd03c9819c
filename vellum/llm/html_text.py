"""Extract the main text of web pages by deducing each site's template from its pages.

Every page is read as blocks of text inside nested containers.  A container's occurrence vector
says how often it occurs on each page of its host.  Containers with equal vectors form an
equivalence class; a class of several containers on most pages is part of the template.  Classes
nest, as containers do.  What the template's containers hold are its slots.

The main text is in the slot that is reached from the top by following the most text, summed over
the site's pages.  Slots whose text recurs from page to page count little, and inside the main
slot they are left out.  Names are a hint on the slot that bears them: menus, footers, adverts and
the like are no main text, unless such a name stands on a container around the article or around
nearly the whole page.

Vectors are compared by fingerprints that Spark builds with plain aggregates, so a host may hold
any share of all pages.  Pages of hosts with too few pages for a template, and pages without the
site's main slot, are judged by their own text in the same way.

Defined results: a missing or empty page, and one without main text, give an empty text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from vellum.llm.tables import written

#: A template needs so many pages of a host, and a class so many containers and this share of pages.
LEAST_PAGES = 5
LEAST_CONTAINERS = 3
LEAST_SHARE = 0.5
#: A slot's text recurs when it has at most this many different texts for each page.
RECURRING_TEXTS = 0.5
#: Share of the text around it that a container holds when it wraps a page.
WRAPPER_SHARE = 0.9
#: How much more text counts in an article, and how much less in wrappers with a doubtful name and in recurring slots.
HINT = 10

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = frozenset("body main article section div nav header footer aside form ul ol dl table figure details dialog menu".split())
#: Tags that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
MAIN = frozenset(("main", "article"))
#: Elements, and words in class names, ids and roles, of what surrounds the main text.
SURROUNDINGS = frozenset(
    "nav header footer aside form dialog menu ad ads advert advertisement banner sponsor sponsored promo navigation navbar "
    "breadcrumb breadcrumbs sidebar cookie cookies consent notice newsletter subscribe popup modal share social related comment "
    "comments respond reply replies login search widget toolbar masthead contentinfo complementary".split())

Path = tuple[str, ...]
#: Characters of text in each container, and those that are in no container inside it.
Sizes = dict[Path, tuple[int, int]]


def container_name(tag: str, attributes: str) -> str:
    """A container's tag, followed by its class names, id and role."""
    words = " ".join("".join(match.groups("")) for match in NAMES.finditer(attributes)).lower().split()
    return " ".join([tag, *words])


def read_blocks(page: str) -> tuple[list[tuple[Path, str]], Counter[Path]]:
    """The blocks of text of a page in order, each with the containers around it.

    Also returns how often each container occurs.
    """
    blocks, path, parts, done = [], [], [], 0
    occurrences: Counter[Path] = Counter()

    def close_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append((tuple(path), text))
        parts.clear()

    for markup in MARKUP.finditer(page):
        parts.append(page[done:markup.start()])
        done = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue  # comments and elements without readable text leave no gap
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        if tag not in CONTAINERS:
            continue
        if not markup["close"]:
            path.append(container_name(tag, markup["attributes"]))
            occurrences[tuple(path)] += 1
        else:
            depth = next((i for i in reversed(range(len(path))) if path[i].split(" ")[0] == tag), None)
            if depth is not None:
                del path[depth:]
    parts.append(page[done:])
    close_block()
    return blocks, occurrences


def surrounds(name: str) -> bool:
    """Whether a container's name says that it stands around the main text."""
    return not SURROUNDINGS.isdisjoint(re.split("[^a-z]+", name))


def is_main(path: Path) -> bool:
    """Whether a container is an article or main element."""
    return bool(path) and path[-1].split(" ")[0] in MAIN


def text_sizes(blocks: list[tuple[Path, str]]) -> Sizes:
    sizes = {(): (0, 0)}
    for path, text in blocks:
        for depth in range(len(path) + 1):
            total, own = sizes.get(path[:depth], (0, 0))
            sizes[path[:depth]] = total + len(text), own + (len(text) if depth == len(path) else 0)
    return sizes


def wraps(path: Path, around: Path, sizes: Sizes) -> bool:
    """Whether a container holds the article, or nearly all text of the one around it in several containers."""
    if any(map(is_main, (around[:depth] for depth in range(1, len(around) + 1)))):
        return False
    inside = [other for other in sizes if len(other) > len(path) and other[:len(path)] == path]
    several = sum(len(other) == len(path) + 1 for other in inside) > 1
    return any(map(is_main, inside)) or several and sizes[path][0] >= WRAPPER_SHARE * sizes[around][0]


def main_slot(sizes: Sizes, recurring: frozenset[Path]) -> Path:
    """The container of the main text, reached by following the most text from the top.

    The way ends at an article, where text stands beside containers, and where no container has
    more text than the others together.
    """

    def weight(path: Path) -> float:
        holds_article = is_main(path) or any(is_main(other) and other[:len(path)] == path for other in sizes)
        size = sizes[path][0] * (HINT if holds_article else 1) / (HINT if path in recurring else 1)
        if path[-1].split(" ")[0] == "body" or not surrounds(path[-1]):
            return size
        return size / HINT if wraps(path, path[:-1], sizes) else 0

    slot: Path = ()
    while not is_main(slot):
        weights = {path: weight(path) for path in sizes if len(path) == len(slot) + 1 and path[:-1] == slot}
        best = max(weights, key=weights.get, default=None)
        if best is None or 2 * weights[best] <= sum(weights.values()):
            break
        if sizes[slot][1] and not any(is_main(path) and path[:len(best)] == best for path in sizes):
            break
        slot = best
    return slot


def main_text(page: str, site_slot: Path | None = None, recurring: frozenset[Path] = frozenset()) -> str:
    """The main text, one line a block.

    ``site_slot`` is the site's container of the main text, ``recurring`` has the template's slots
    whose text recurs from page to page.
    """
    blocks, _ = read_blocks(page)
    sizes = text_sizes(blocks)
    slot = site_slot if site_slot in sizes else main_slot(sizes, recurring)
    left_out = {path for path in sizes if len(path) > len(slot) and path[:len(slot)] == slot and path[-1].split(" ")[0] != "body"
                and (path in recurring or surrounds(path[-1]) and not wraps(path, path[:-1], sizes))}
    return "\n".join(text for path, text in blocks if path[:len(slot)] == slot
                     and not any(path[:depth] in left_out for depth in range(len(slot) + 1, len(path) + 1)))


def slot_name(path: Path) -> str:
    return "\n".join(path)


def slot_path(name: str) -> Path:
    return tuple(name.split("\n")) if name else ()


SLOT_TYPE = (StructType().add("slot", StringType()).add("times", IntegerType()).add("content", LongType())
             .add("size", LongType()).add("own", LongType()))


@F.pandas_udf(ArrayType(SLOT_TYPE))
def page_slots(pages: pd.Series) -> pd.Series:
    """Each container of a page that has text: how often it occurs, a hash of its text, and its sizes."""

    def slots(page: str) -> list[dict]:
        blocks, occurrences = read_blocks(page)
        texts: dict[Path, list[str]] = {}
        for path, text in blocks:
            for depth in range(1, len(path) + 1):
                texts.setdefault(path[:depth], []).append(text)
        sizes = text_sizes(blocks)
        return [{"slot": slot_name(path), "times": occurrences[path], "size": sizes[path][0], "own": sizes[path][1],
                 "content": xxhash.xxh3_64_intdigest("\n".join(parts).encode()) - 2**63} for path, parts in texts.items()]

    return pages.map(lambda page: slots(page or ""))


@F.pandas_udf(StringType())
def site_main_slot(templates: pd.Series) -> pd.Series:
    """The main slot of each template, given as an array of (slot, size, own, recurs)."""

    def chosen(slots: list[dict]) -> str:
        sizes = {slot_path(slot["slot"]): (slot["size"], slot["own"]) for slot in slots}
        top = [size for path, (size, _) in sizes.items() if len(path) == 1]
        return slot_name(main_slot({(): (sum(top), 0)} | sizes, frozenset(slot_path(slot["slot"]) for slot in slots if slot["recurs"])))

    return templates.map(chosen)


def site_templates(pages: DataFrame, host: Column) -> DataFrame:
    """For each host with a template, ``host``, its ``main`` slot and its ``recurring`` slots."""
    # Repeated and mirrored pages count once: an article that occurs twice is no part of the template.
    page = F.xxhash64("html").alias("page")
    read = pages.select(host.alias("host"), page, page_slots("html").alias("slots")).dropDuplicates(["host", "page"])
    slots = read.select("host", "page", F.explode("slots").alias("s")).select("host", "page", "s.*")
    texts = written(slots.groupBy("host", "slot", "content").agg(
        F.count("*").alias("n_with"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        F.sum("size").alias("size"), F.sum("own").alias("own")))
    sizes = pages.select(host.alias("host"), page).distinct().groupBy("host").agg(F.count("*").alias("n_pages")).where(F.col("n_pages") >= LEAST_PAGES)
    vectors = texts.groupBy("host", "slot").agg(
        F.sum("n_with").alias("n_with"), F.bit_xor("vector").alias("vector"), F.sum("size").alias("size"), F.sum("own").alias("own"),
        (F.count("*") <= RECURRING_TEXTS * F.sum("n_with")).alias("recurs"))
    classes = (vectors.join(sizes, "host").where(F.col("n_with") >= LEAST_SHARE * F.col("n_pages"))
               .groupBy("host", "vector").agg(F.collect_list(F.struct("slot", "size", "own", "recurs")).alias("slots"))
               .where(F.size("slots") >= LEAST_CONTAINERS))
    templates = written(classes.groupBy("host").agg(F.flatten(F.collect_list("slots")).alias("slots")))
    recurring = F.transform(F.filter("slots", lambda slot: slot["recurs"]), lambda slot: slot["slot"])
    return templates.select("host", site_main_slot("slots").alias("main"), recurring.alias("recurring"))


def extract_text(pages: DataFrame, host: Column) -> DataFrame:
    """Add ``text``, the main text, to every row of ``pages`` (with ``url`` and ``html``).

    ``host`` is an expression for the site a page belongs to.
    """

    @F.pandas_udf("string")
    def extracted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page or "", slot_path(slot) if slot else None, frozenset(map(slot_path, recurring if slot is not None else ())))
                             for page, slot, recurring in zip(*batch)], dtype=object)

    templates = written(site_templates(pages, host)).withColumnsRenamed({"host": "__host", "main": "__main", "recurring": "__recurring"})
    return (pages.withColumn("__host", host).join(templates, "__host", "left")
            .withColumn("text", extracted("html", "__main", "__recurring"))
            .select(*dict.fromkeys([*pages.columns, "text"])))
