"""The main text of web pages, from containers that the pages of a host agree on.

Each page names the innermost container that holds nearly all of its text with the main heading.
Containers are compared by their path of tags and classes, with digits left out, and the pages of
a host vote. The winning path is then used for all its pages on which it loses next to nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecandle.llm.url_filter import url_parts
from lakecandle.session import fresh_folder
from lakecandle.sources.tables import stage_to

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CONTAINERS = {"body", "div", "section", "article", "main", "td", "center", "form", "header"}
_BLOCKS = _CONTAINERS | {
    "address", "blockquote", "dd", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
    "hr", "li", "ol", "p", "pre", "table", "tbody", "tfoot", "th", "thead", "tr", "ul"}
_NEVER_TEXT = {
    "aside", "button", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title"}
#: Words in a class or id that speak for something around an article. Layouts use them too, as in
#: ``has-sidebar``, so a container with most of the page's text stays if its name has other words
#: as well or if it holds a main heading.
_SURROUNDINGS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NEARLY_ALL = 0.95
#: Containers nested deeper count as part of the one at this depth, so that a page with thousands of
#: tags left open needs no longer paths than others.
_DEEPEST = 100


class _Page(HTMLParser):
    """Blocks of text with the container each stands in; ``read`` leaves out what surrounds an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.paths, self.parents, self.sizes = [""], [-1], [0]
        self._tags, self._depths = [""], [0]
        self._named: list[set[str]] = [set()]  # words in the class and id of each container
        self._headings: list[int] = []  # containers of main headings
        self._open: list[tuple[str | None, int, bool]] = []  # tag, container, whether its text counts
        self._words: list[str] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open

    def _state(self) -> tuple[int, bool]:
        return self._open[-1][1:] if self._open else (0, True)

    def _end_block(self) -> None:
        text = " ".join("".join(self._words).split())
        if text:
            self.blocks.append((self._state()[0], text))
        self._words.clear()

    def _close_to(self, place: int) -> None:
        for tag, *_ in self._open[place:]:
            if tag:
                self._places[tag].pop()
        del self._open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            # A paragraph ends where the next block begins, with everything left open in it.
            self._end_block()
            around = max((self._places[t][-1] for t in _CONTAINERS if self._places[t]), default=-1)
            if self._places["p"] and self._places["p"][-1] > around:
                self._close_to(self._places["p"][-1])
        elif tag == "br":
            self._words.append(" ")
        if tag in _VOID:
            return
        container, counts = self._state()
        if tag in _CONTAINERS or tag in _NEVER_TEXT:
            named = dict(attrs)
            names = f"{named.get('class') or ''} {named.get('id') or ''}"
            if tag in _NEVER_TEXT:
                self._end_block()
                counts = False
            elif counts and self._depths[container] < _DEEPEST:
                kind = ".".join([tag, *sorted(re.sub(r"\d+", "", named.get("class") or "").split())])
                self.paths.append(f"{self.paths[container]}/{kind}")
                self.parents.append(container)
                self.sizes.append(0)
                self._tags.append(tag)
                self._depths.append(self._depths[container] + 1)
                self._named.append({w.lower() for w in _NAME_WORDS.findall(names)} if tag != "body" else set())
                container = len(self.paths) - 1
        elif tag == "h1" and counts:
            self._headings.append(container)
        self._places[tag].append(len(self._open))
        self._open.append((tag, container, counts))

    def handle_endtag(self, tag: str) -> None:
        if not self._places[tag]:
            return
        place = self._places[tag][-1]
        if tag in _BLOCKS or not self._open[place][2]:
            self._end_block()
            self._close_to(place)
        else:
            # What was opened inside an inline tag stays open.
            self._places[tag].pop()
            self._open[place] = (None, *self._open[place][1:])
            while self._open and self._open[-1][0] is None:
                self._open.pop()

    def handle_data(self, data: str) -> None:
        container, counts = self._state()
        if counts:
            self._words.append(data)
            if not self._places["a"]:
                self.sizes[container] += len(data)

    def read(self, html: str) -> _Page:
        self.feed(html)
        self.close()
        self._end_block()
        self._leave_out_surroundings()
        return self

    def _sizes_within(self) -> list[int]:
        """Text outside links in each container and all those inside it."""
        sizes = self.sizes.copy()
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        return sizes

    def _with_parents(self, container: int) -> list[int]:
        """A container and all those around it, the innermost first."""
        line = []
        while container >= 0:
            line.append(container)
            container = self.parents[container]
        return line

    def _leave_out_surroundings(self) -> None:
        """Forget the text of containers that stand around an article.

        A form or header goes as well, unless it is laid around most of the page's text and has
        containers or the main heading in it. An article's own header stays if it has that heading.
        """
        within = self._sizes_within()
        headed = {i for heading in set(self._headings) for i in self._with_parents(heading)}
        divided = set(self.parents)
        out, in_article = [False], [False]
        for i in range(1, len(within)):
            parent, tag = self.parents[i], self._tags[i]
            most = 2 * within[i] > within[0]
            wraps = most and (i in headed or not self._named[i] <= _SURROUNDINGS)
            beside = not (wraps or self._named[i].isdisjoint(_SURROUNDINGS))
            if tag in ("form", "header"):
                own_title = tag == "header" and in_article[parent] and i in headed
                beside = not (own_title or most and (i in headed or i in divided)) or beside and not own_title
            out.append(out[parent] or beside)
            in_article.append(in_article[parent] or tag in ("article", "main"))
        self.blocks = [(c, text) for c, text in self.blocks if not out[c]]
        self.sizes = [0 if gone else n for n, gone in zip(self.sizes, out, strict=True)]

    def best_path(self) -> tuple[str, int]:
        """Path of the container of the article, and the size of its text outside links.

        It is the innermost one with nearly all text and the main headings, or the ``article`` or
        ``main`` around it, so that short parts such as a lead beside the body are not lost.
        """
        sizes = self._sizes_within()
        best = max((i for i, n in enumerate(sizes) if n >= _NEARLY_ALL * sizes[0]), default=0) if sizes[0] else 0
        around = self._with_parents(best)
        for heading in set(self._headings):
            if sizes[heading]:
                shared = set(self._with_parents(heading))
                around = [i for i in around if i in shared]
        best = next((i for i in reversed(around) if re.match("(article|main)(\\.|$)", self.paths[i].rpartition("/")[2])), around[0])
        return self.paths[best], sizes[best]


def _read(html: pd.Series) -> pd.DataFrame:
    rows = []
    for text in html:
        page = _Page().read(text or "")
        rows.append((*page.best_path(), [page.paths[c] for c, _ in page.blocks], [t for _, t in page.blocks]))
    return pd.DataFrame(rows, columns=["best", "size", "paths", "texts"])


def _text_within(path: str) -> Column:
    """Blocks inside containers of a path, joined in page order."""
    inside = f"filter(arrays_zip(__page.paths, __page.texts), b -> startswith(concat(b.paths, '/'), concat({path}, '/')))"
    return F.expr(f"array_join(transform({inside}, b -> b.texts), '\\n\\n')")


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Put ``text`` and ``n_chars`` (in code points) in place of every page's HTML; other columns stay.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line in page order. A null or empty page has an empty text. Pages without a
    host vote together. Columns named ``text`` or ``n_chars`` are replaced; an empty table stays empty.
    """
    spark = pages.sparkSession
    page = F.pandas_udf(_read, "best string, size long, paths array<string>, texts array<string>")(F.col(html_col))
    # Pages are parsed once; the blocks are kept for choosing among them after the vote.
    folder = fresh_folder(spark, "blocks")
    parsed = pages.withColumn("__host", url_parts(F.col(url_col))[0]).withColumn("__page", page).drop(html_col)
    parsed.write.option("compression", "zstd").parquet(folder)
    parsed = spark.read.schema(parsed.schema).parquet(folder)
    votes = (parsed.where("__page.size > 0").groupBy("__host", F.col("__page.best").alias("path")).agg(F.sum("__page.size").alias("size"))
             .groupBy(F.col("__host").alias("__of")).agg(F.max(F.struct("size", "path"))["path"].alias("__path")))
    # Written first, so that Spark knows the size of this table before it plans the join.
    votes, _ = stage_to(spark, votes)
    joined = parsed.join(votes, F.col("__host") == F.col("__of"), "left")
    # A page with another layout than its host's keeps its own container.
    joined = joined.withColumn("__agreed", _text_within("__path")).withColumn("__own", _text_within("__page.best"))
    whole = (F.col("__agreed") != "") & (F.length("__agreed") >= _NEARLY_ALL * F.length("__own"))
    return (joined.withColumn("text", F.when(whole, F.col("__agreed")).otherwise(F.col("__own")))
            .drop("__host", "__of", "__path", "__page", "__agreed", "__own")
            .withColumn("n_chars", F.length("text").cast("long")))
