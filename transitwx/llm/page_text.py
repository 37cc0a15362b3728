"""HTML extraction: the main text of a web page by tag-path ratios.

Text nodes that share a path of tags from the root belong together. For each
path the characters and the punctuation per text node are measured, smoothed
over neighbouring paths and fused into one score; paths that reach a share of
the page's mean score hold content. The main text is every block of the
article around the element that all content paths share, but for containers
without a content path whose text is mostly links: those are menus and lists of
other pages, whatever they are called.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.session import table_path

_PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text, and names that mark an element as such.
_ASIDE = frozenset("nav footer aside form script style noscript template button select textarea iframe svg canvas head title dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer gdpr "
    "masthead menu nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that say nothing when joined to such a name, as in ``site-footer`` or ``related-posts``.
_PLAIN_NAMES = frozenset(
    "area articles bar block bottom box container content form global inner item items left links list main menu mobile module outer page "
    "panel posts primary right secondary section site slot stories text top unit wrap wrapper".split()
)
#: A new element of the key ends open elements of the value up to the nearest container.
_CLOSES = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_CONTAINERS = frozenset("article aside blockquote body div dl footer form header html main nav ol section table td th ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NEVER_ASIDE = _HEADINGS | {"html", "body", "article", "main"}
_LINK_SHARE = 0.5
#: Share of the page's mean score that a content path reaches.
THRESHOLD = 0.5
_PUNCTUATION = re.compile(r"[.,;:!?。，、]")


def names_aside(names: str) -> bool:
    """Whether one of the names, as in a class attribute, marks what is not main text.

    Every part of the name must do so or say nothing: ``related-posts`` does, ``related-work`` does not.
    """
    parts = [set(re.findall("[a-z]+", name.lower())) for name in names.split()]
    return any(p & _ASIDE_NAMES and p <= _ASIDE_NAMES | _PLAIN_NAMES for p in parts)


def text_nodes(page: str) -> list[tuple[tuple[tuple[str, int], ...], int, str, bool]]:
    """Text nodes as (path of (tag, element number), block number, text, aside), in page order.

    A block ends where an element other than an inline one begins or ends. Open
    paragraphs end at the next block element, as browsers do.
    """
    stack: list[tuple[str, int, bool]] = []
    nodes, count, block, skip = [], 0, 0, ""
    for piece in _PIECE.finditer(page):
        tag = piece[2]
        if tag is None:
            if not skip and not piece[0].startswith(("<!", "<?")):
                nodes.append((tuple((t, n) for t, n, _ in stack), block, piece[0], stack[-1][2] if stack else False))
            continue
        tag = tag.lower()
        if skip and not (piece[1] and tag == skip):
            continue
        skip = ""
        if tag not in _INLINE:
            block += 1
        if piece[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if tag in _INLINE and stack[k][0] not in _INLINE:
                    break
            continue
        if tag in _VOID:
            if tag == "br":
                nodes.append((tuple((t, n) for t, n, _ in stack), block, " ", stack[-1][2] if stack else False))
            continue
        ends = _CLOSES.get(tag, set()) | (set() if tag in _INLINE else {"p"})
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ends:
                del stack[k:]
                break
            if stack[k][0] in _CONTAINERS:
                break
        aside = tag in _ASIDE or tag not in _NEVER_ASIDE and any(map(names_aside, (m[1] or m[2] or m[3] or "" for m in _NAMED.finditer(piece[3]))))
        if tag == "header" and not any(t in ("article", "main") for t, _, _ in stack):
            aside = True
        count += 1
        stack.append((tag, count, aside or bool(stack and stack[-1][2])))
        if tag in _RAW:
            skip = tag
    return nodes


def link_lists(nodes: list[tuple[tuple[tuple[str, int], ...], int, str, bool]], content: set[tuple[str, ...]]) -> set[tuple[str, int]]:
    """Containers without a content path or heading, most of whose text is links."""
    sums: dict[tuple[str, int], list[int]] = {}
    for path, _, text, _ in nodes:
        tags = [t for t, _ in path]
        kept = tuple(t for t in tags if t not in _INLINE) in content or not _HEADINGS.isdisjoint(tags)
        size = len(text.strip())
        for element in path:
            if element[0] in _CONTAINERS:
                own = sums.setdefault(element, [0, 0, 0])
                own[0], own[1], own[2] = own[0] + size, own[1] + size * ("a" in tags), own[2] + (kept and size > 0)
    return {element for element, (size, links, kept) in sums.items() if not kept and links > _LINK_SHARE * size}


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The main text: blocks in page order, an empty line between them.

    Paths that score ``threshold`` times the page's mean or more hold content.
    """
    nodes = [(path, block, html.unescape(text), aside) for path, block, text, aside in text_nodes(page or "")]
    paths: dict[tuple[str, ...], list[int]] = {}
    for path, _, text, aside in nodes:
        if not aside and not text.isspace():
            sums = paths.setdefault(tuple(t for t, _ in path if t not in _INLINE), [0, 0, 0])
            sums[0] += 1
            sums[1] += len(text.strip())
            sums[2] += len(_PUNCTUATION.findall(text))
    if not paths:
        return ""
    sums = np.array(list(paths.values()), float)
    ratios = np.stack([sums[:, 1] / sums[:, 0], (sums[:, 2] + 1) / sums[:, 0]])
    kernel = np.array([0.1, 0.8, 0.1])
    smooth = np.stack([np.convolve(np.pad(r, 1, mode="edge"), kernel, "valid") for r in ratios])
    fused = np.sqrt(smooth[0] * smooth[1]) * np.sqrt(sums[:, 1])
    content = {p for p, score in zip(paths, fused) if score >= threshold * fused.mean()}
    weight: dict[tuple, int] = {}
    for path, _, text, aside in nodes:
        blocks = tuple(x for x in path if x[0] not in _INLINE)
        if not aside and tuple(t for t, _ in blocks) in content:
            parent = blocks[:-1] if blocks and blocks[-1][0] not in _CONTAINERS else blocks
            weight[parent] = weight.get(parent, 0) + len(text)
    root = article_root(nodes, shared_root(weight))
    lists = link_lists(nodes, content)
    out: list[str] = []
    last = None
    for path, block, text, aside in nodes:
        if aside or tuple(x for x in path if x[0] not in _INLINE)[: len(root)] != root or not lists.isdisjoint(path[len(root) :]):
            continue
        if block != last:
            out.append("")
            last = block
        out[-1] += text
    return "\n\n".join(t for t in (" ".join(b.split()) for b in out) if t)


def article_root(nodes: list[tuple[tuple[tuple[str, int], ...], int, str, bool]], root: tuple) -> tuple:
    """The element that holds the whole article around ``root``, the element of its body.

    That is the enclosing article or main element, or else the nearest one that
    adds text, if none of that is aside. If the headline stands further out, the
    element that holds both is taken; an article that begins with a heading of
    its own looks for it in the main element only.
    """
    texts = [(tuple(x for x in path if x[0] not in _INLINE), aside) for path, _, text, aside in nodes if text and not text.isspace()]
    whole = next((root[: k + 1] for tag in ("article", "main") for k, x in enumerate(root) if x[0] == tag), None)
    if whole is None:
        around = [(shared_root([root, path]), aside) for path, aside in texts if path[: len(root)] != root]
        nearest = max((len(shared) for shared, _ in around), default=len(root))
        whole = root if any(aside for shared, aside in around if len(shared) == nearest) else root[:nearest]
    tags = [(path, {t for t, _ in path}) for path, aside in texts if not aside]
    headlines = next((found for level in ("h1", "h2") if (found := [path for path, held in tags if level in held])), [])
    if any(path[: len(whole)] == whole for path in headlines):
        return whole
    outer = max((shared_root([whole, path]) for path in headlines), key=len, default=whole)
    first = next((held for path, held in tags if path[: len(whole)] == whole), set())
    titled = whole[-1:] and whole[-1][0] == "article" and first & _HEADINGS
    return whole if titled and all(t != "main" for t, _ in outer) else outer


def shared_root(paths: Iterable[tuple]) -> tuple:
    """The longest path that all content shares."""
    root, *others = paths
    for path in others:
        same = 0
        while same < min(len(root), len(path)) and root[same] == path[same]:
            same += 1
        root = root[:same]
    return root


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page; the text is empty if a page has none or its html is null."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    texts = extract_text(spark.read.parquet(table_path(data_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
