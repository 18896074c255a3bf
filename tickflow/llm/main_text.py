"""The main text of web pages, without menus, notices, adverts and the like.

A page is read as a flat list of text blocks.  A decision tree, trained on the
pages labelled in ``labelled_pages.txt``, keeps or drops each by its number of
words and share of linked words, those of its neighbours, and whether it lies in
an article or in a part of the page that is marked as something else.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape
from pathlib import Path

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_PAGES = Path(__file__).parent / "labelled_pages.txt"
FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "article", "marked"]

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S
)
# Elements whose content is no text of the page.
UNREAD = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "object", "math"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BOILERPLATE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|itemprop)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?(?=[\s/>]|\Z)""", re.I)
# Words that mark a part of the page as something other than its text, if its class or id has no other words than these
# and ones about layout: "share-buttons" marks one, "share-price" doesn't.
MARKS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|sidebar\w*|widgets?|footer|masthead|breadcrumbs?|"
    r"cookies?|consent|gdpr|notices?|popup|modal|overlay|comments?|repl(?:y|ies)|disqus|share|sharing|social|related|"
    r"newsletter|subscri\w*|signup|login|pagination|pager|toolbar|skip"
)
LAYOUT = re.compile(
    r"\d*|area|bar|block|body|bottom|box|buttons?|col|column|container|form|global|group|header|holder|icons?|inner|items?|js|left|links?|"
    r"lists?|main|outer|page|panel|posts?|primary|right|row|secondary|section|site|slot|thread|to|top|unit|wrap|wrapper"
)
# Class names that say what a page has or shows, such as "has-sidebar", "page-with-menu" and "comments-open".
STATES = re.compile(r"(?<!\S)(?:\S*[-_])?(?:has|with|without|no)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled)(?!\S)")
# A form that holds one of these before it ends is wrapped around the page.
FORM_CONTENT = re.compile(r"<(/form|h1|nav|header|footer|article|main)(?=[\s/>])", re.I)
UNSURE, SURE = 1, 2  # marked by a name or form, which may be a wrapper's; marked by the kind of element


def _names_other(value: str) -> bool:
    """Whether a class or id attribute names a part of the page that isn't its text."""
    names = [re.split(r"[-_]+", name) for name in STATES.sub("", value).split()]
    return any(
        any(MARKS.fullmatch(word) for word in words) and all(MARKS.fullmatch(word) or LAYOUT.fullmatch(word) for word in words)
        for words in names
    )


def _marked(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element begins a part of the page that isn't its main text, and how surely."""
    if name == "form":
        return UNSURE
    if name in BOILERPLATE or (name == "header" and not in_article):
        return SURE
    unsure = 0
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if name in ("html", "body", "article", "main"):
            return 0
        if key == "hidden" or (key == "role" and value in ROLES):
            return SURE
        if key in ("class", "id") and _names_other(value):
            unsure = UNSURE
    return unsure


def read_blocks(html: str) -> list[tuple[str, float, bool, bool]]:
    """``(text, share of linked words, in an article, in a marked part)`` of each text block, in page order."""
    blocks, parts, linked = [], [], 0
    stack: list[tuple[str, bool, int]] = [("", False, 0)]  # open elements: name, in an article, in a marked part
    links = at = 0
    first_article = True

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, min(1.0, linked / len(text.split())), stack[-1][1], bool(stack[-1][2])))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = unescape(raw)
        parts.append(text)
        if links:
            linked += len(text.split())

    while found := MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not name:
            continue
        if name in UNREAD:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>|\Z", re.I).search(html, at)
                at = end.end()
            continue
        if name == "a":
            links = 0 if closing else 1
        if name not in INLINE:
            end_block()
        if name in VOID or (name in INLINE and name != "span"):
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        else:
            _, article, marked = stack[-1]
            if stack[-1][0] == "head" or (name in ("p", "li") and stack[-1][0] == name):  # their end tags may be left out
                stack.pop()
                _, article, marked = stack[-1]
            if name in ("body", "main") or (name == "article" and first_article and marked == UNSURE):
                marked = 0  # what is around the main text is a wrapper, whatever its name
            first_article = first_article and name != "article"
            wraps = name == "form" and not marked and (inner := FORM_CONTENT.search(html, at)) and inner[1].lower() != "/form"
            marked = max(marked, 0 if wraps else _marked(name, attributes, article))
            if name == "span" and marked and not stack[-1][2]:
                end_block()
            stack.append((name, article or name in ("article", "main"), marked))
    add(html[at:])
    end_block()
    return blocks


def features(blocks: list[tuple[str, float, bool, bool]]) -> list[tuple[float, ...]]:
    """The ``FEATURES`` of each block."""
    return _with_neighbours([(len(text.split()), links, article, marked) for text, links, article, marked in blocks])


def _with_neighbours(blocks: list[tuple[int, float, bool, bool]]) -> list[tuple[float, ...]]:
    sizes = [(0, 0.0), *(block[:2] for block in blocks), (0, 0.0)]
    return [
        (*sizes[i + 1], *sizes[i], *sizes[i + 2], float(article), float(marked))
        for i, (_, _, article, marked) in enumerate(blocks)
    ]


def labelled_blocks(path: Path) -> pd.DataFrame:
    """The ``FEATURES`` of each block in a file of labelled pages, and whether it is ``main`` text."""
    rows = []
    for page in path.read_text().splitlines():
        if not page.startswith("#"):
            found = [re.fullmatch(r"(\d+)([Ll]?)(a?)(m?)([-+])", block).groups() for block in page.split()]
            values = _with_neighbours([(int(n), {"L": 1.0, "l": 1 / 3, "": 0.0}[links], bool(a), bool(m)) for n, links, a, m, _ in found])
            rows += [(*v, float(block[-1] == "+")) for v, block in zip(values, found, strict=True)]
    return pd.DataFrame(rows, columns=[*FEATURES, "main"])


def train_tree(spark: SparkSession, labels_path: Path = LABELLED_PAGES) -> tuple | float:
    """A decision tree fitted to the labelled blocks: ``(feature, threshold, left, right)``, or a leaf's class."""
    table = spark.createDataFrame(labelled_blocks(labels_path).astype(float))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    model = DecisionTreeClassifier(labelCol="main", maxDepth=6, minInstancesPerNode=1, seed=1).fit(rows)

    def nodes(node) -> tuple | float:
        if not node.subtreeDepth():
            return node.prediction()
        split = node.split()
        return (split.featureIndex(), split.threshold(), nodes(node.leftChild()), nodes(node.rightChild()))

    return nodes(model._call_java("rootNode"))


def keeps(tree: tuple | float, values: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if values[feature] <= threshold else right
    return tree == 1.0


def page_text(html: str | None, keep: Callable[[tuple[float, ...]], bool]) -> str:
    blocks = read_blocks(html or "")
    return " ".join(block[0] for block, values in zip(blocks, features(blocks), strict=True) if keep(values))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of ``html``.

    White space within a block becomes one space and blocks are joined by one
    space.  A page without main text, or without html, gets an empty text.  A
    column already called ``text`` is replaced.
    """
    tree = train_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return html.map(lambda page: page_text(page, lambda values: keeps(tree, values)))

    return pages.withColumn("text", main_text("html")).drop("html")
