"""Main text of web pages by site style trees.

Pages of one host share their layout.  Merging their element trees shows, for every
branch, how much it differs from page to page: the entropy of its texts and of its child
elements.  Menus, notices and footers repeat and have low entropy; articles do not.  Branches
of low importance are cut from each page, and what their elements are named for counts
as well, so that hosts with few pages are cleaned too.  Neither cuts the page's article or what
stands around it, even where a host shows the same article on many pages, nor most of the text of
a page without one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weaklabel.llm.tables import corpus_table, unused, written
from weaklabel.llm.url_rules import host_of

# A branch is judged by its entropy once it was seen on so many different pages of the host.
MIN_PAGES = 8
MIN_IMPORTANCE = 0.3
TEXT_WEIGHT = 0.9

# Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video", "head", "title"}
# Elements that can stand in a head; any other start tag, or text, ends one that is still open.
IN_HEAD = {"html", "head", "title", "base", "basefont", "bgsound", "link", "meta", "script", "style", "noscript", "template"}
# Elements that hold navigation, forms and other surroundings.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "fieldset"}
MAIN = {"article", "main"}
# Elements that are surroundings however much text they hold, unless an article stands in them.
NEVER_WHOLE = AROUND - {"form", "fieldset"} | {"header"}
# Elements that make up the style tree; the others belong to the branch they stand in.
BRANCHES = AROUND | MAIN | {"body", "div", "section", "header", "ul", "ol", "dl", "table"}
# Other elements that begin and end a block of text.
BLOCKS = BRANCHES | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "blockquote",
                     "pre", "figure", "figcaption", "address", "hr", "details", "summary", "html"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in the class, id or role of surroundings.
AROUND_WORDS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|foot|footer|sidebar|widget|cookies?|consent|"
    r"notices?|notification|alert|popup|modal|newsletter|subscri\w*|signup|login|search|shar(e|ing)|social|related|recommend\w*|"
    r"comments?|respond|replies|disqus|pagination|pager|toolbar|copyright)(?![a-z])")
HEADER_WORDS = re.compile(r"(?<![a-z])(header|masthead)(?![a-z])")


class _Branch:
    __slots__ = ("tag", "path", "up", "main", "around", "low", "hidden", "cut", "running", "styles", "texts")

    def __init__(self, tag: str, path: int, up: _Branch | None, around: bool = False, low: bool = False, hidden: bool = False):
        self.tag, self.path, self.up, self.around, self.low = tag, path, up, around, low
        self.main = tag in MAIN or up is not None and up.main
        self.hidden = hidden or up is not None and up.hidden  # cut whatever it holds
        self.cut, self.running, self.styles, self.texts = False, 0, [], []

    def above(self) -> Iterator[_Branch]:
        branch = self.up
        while branch:
            yield branch
            branch = branch.up


class _Page(HTMLParser):
    """Reads a page into blocks of text and the branches of its style tree."""

    def __init__(self, low: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.low, self.unseen, self.parts = low, [], []
        self.open = [_Branch("", 0, None)]
        self.branches = self.open[:]  # in page order
        self.closed: list[_Branch] = []
        self.blocks: list[tuple[str, _Branch]] = []
        self.linked, self.running = False, 0
        self.html, self.lines, self.last_end = "", [], {}

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            for branch in self.open:
                branch.texts.append(text)
                branch.running += self.running
            self.blocks.append((text, self.open[-1]))
        self.parts, self.running = [], 0

    def cut(self) -> None:
        """Mark what is cut.  Surroundings by name, and branches of low importance, stay if they hold
        most of the running text (the text outside links), or the main element, or an article
        longer than all that is left."""

        def mark() -> None:
            for branch in self.branches[1:]:
                branch.cut = branch.hidden or branch.low or branch.around or branch.up.cut

        def keep(branch: _Branch) -> None:
            """Of a text that repeats as a whole, every part repeats: importance cuts none of them."""
            if branch.low:
                whole = {branch}
                for other in self.branches:
                    if other.up in whole:
                        whole.add(other)
                for other in whole:
                    other.low = False
            branch.around = False

        found = [b for b in self.branches if b.tag in MAIN and b.texts and not b.hidden]
        around_main = {above for b in found for above in b.above()}
        for branch in self.branches:
            if branch.tag not in NEVER_WHOLE and 2 * branch.running > self.branches[0].running and (
                    not branch.low or not found or branch.main or branch in around_main):
                keep(branch)
        mark()
        branch = max(found, key=lambda b: (b.tag == "main", b.running), default=None)
        if branch and branch.cut and (branch.tag == "main" or len("".join(branch.texts)) > sum(len(t) for t, b in self.blocks if not b.cut)):
            keep(branch)
            for branch in branch.above():
                branch.around = branch.low = False
            mark()

    def never_ends(self, tag: str) -> bool:
        """Whether no end tag follows the start tag at the present position."""
        if tag not in self.last_end:
            self.lines = self.lines or [0, *(m.end() for m in re.finditer("\n", self.html))]
            self.last_end[tag] = max((m.start() for m in re.finditer(rf"</{tag}\b", self.html, re.I)), default=-1)
        line, column = self.getpos()
        return self.last_end[tag] < self.lines[line - 1] + column

    def handle_starttag(self, tag, attrs):
        if self.unseen[:1] == ["head"] and (tag == "body" or len(self.unseen) == 1 and tag not in IN_HEAD):
            self.unseen = []
        # The page goes on after an element that is never closed; a script or style sheet is no text even then.
        if tag in UNSEEN and (tag in ("head", "script", "style") or not self.never_ends(tag)):
            self.unseen.append(tag)
        if self.unseen:
            return
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.linked = True
        if tag in BRANCHES:
            up, names = self.open[-1], dict(attrs)
            label = " ".join((names.get(k) or "").lower() for k in ("class", "id", "role")).strip()
            style = re.sub(r"\d{2,}", "", f"{tag} {label}")  # numbers of posts and the like
            around = tag not in MAIN and tag != "body" and (
                tag in AROUND or label and AROUND_WORDS.search(label)
                or not up.main and (tag == "header" or label and HEADER_WORDS.search(label)))
            path = xxhash.xxh64_intdigest(style, up.path) >> 1
            up.styles.append(style)
            self.open.append(_Branch(tag, path, up, bool(around), path in self.low, "hidden" in names and tag != "body"))
            self.branches.append(self.open[-1])

    def handle_endtag(self, tag):
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag) :]
            return
        if tag in BLOCKS:
            self.end_block()
        elif tag == "a":
            self.linked = False
        if tag in BRANCHES and any(b.tag == tag for b in self.open):
            while (branch := self.open.pop()).tag != tag:
                self.closed.append(branch)
            self.closed.append(branch)

    def handle_startendtag(self, tag, attrs):
        if tag in EMPTY or tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data):
        if self.unseen == ["head"] and data.strip():
            self.unseen = []
        if not self.unseen:
            self.parts.append(data)
            self.running += 0 if self.linked else len(data.strip())

    def read(self, html: str) -> _Page:
        self.html = html
        self.feed(html)
        self.close()
        self.end_block()
        self.closed += self.open[1:]
        return self


def _main_text(html: str | None, low: frozenset[int]) -> str:
    page = _Page(low).read(html or "")
    page.cut()
    blocks = [(text, branch.main) for text, branch in page.blocks if not branch.cut]
    if any(main for _, main in blocks):  # what stands beside the article is not part of it
        blocks = [b for b in blocks if b[1]]
    return "\n".join(text for text, _ in blocks)


def low_branches(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """One row (host, low) per host that has branches of low importance, with their paths.

    Copies of a page count once.  A branch's importance is the weighted mean of the
    entropies of its texts and its child elements over the host's pages, relative to
    that of pages which all differ.
    """

    def branches(batches):
        for batch in batches:
            rows = []
            for host, text in zip(*(c.to_pylist() for c in batch.columns)):
                closed = _Page().read(text or "").closed
                code = [xxhash.xxh64_intdigest("\n".join(b.texts)) >> 1 for b in closed]
                page = xxhash.xxh64_intdigest(repr(code)) >> 1
                for branch, own in zip(closed, code):
                    if branch.tag != "body":
                        rows += [(host, branch.path, "text", own, page),
                                 (host, branch.path, "style", xxhash.xxh64_intdigest("\n".join(branch.styles)) >> 1, page)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                ["host", "path", "kind", "variant", "page"])

    seen = pages.select(host_of(F.col(url)).alias("host"), html).mapInArrow(
        branches, "host string, path bigint, kind string, variant bigint, page bigint").distinct()
    variants = seen.groupBy("host", "path", "kind", "variant").agg(F.count("*").alias("n"))
    entropy = 1 - F.sum(F.col("n") * F.log("n")) / F.sum("n") / F.log(F.sum("n"))
    weight = F.when(F.col("kind") == "text", TEXT_WEIGHT).otherwise(1 - TEXT_WEIGHT)
    judged = variants.groupBy("host", "path", "kind").agg(entropy.alias("entropy"), F.sum("n").alias("pages")).where(F.col("pages") >= MIN_PAGES)
    importance = judged.groupBy("host", "path").agg(F.sum(F.col("entropy") * weight).alias("importance"))
    return importance.where(F.col("importance") < MIN_IMPORTANCE).groupBy("host").agg(F.collect_list("path").alias("low"))


def with_main_text(pages: DataFrame, html: str = "html", url: str = "url", name: str = "text") -> DataFrame:
    """``pages`` with the main text: its blocks in page order, one to a line.

    Character references are decoded and white space inside a block is one space.  Null
    or empty html, and pages without text, give an empty text.  Pages without a host
    are one site.  ``name`` must be free in ``pages``.
    """
    host, low = unused(pages, "site"), unused(pages, "low")
    site = written(low_branches(pages, html, url), "low-branches").select(F.col("host").alias(host), F.col("low").alias(low))
    joined = pages.withColumn(host, host_of(F.col(url))).join(site, host, "left").select(*pages.columns, low)
    place, n = pages.columns.index(html), len(pages.columns)

    def extract(batches):
        for batch in batches:
            texts = [_main_text(t, frozenset(paths or ())) for t, paths in zip(batch.column(place).to_pylist(), batch.column(n).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array(texts, pa.string())], [*batch.schema.names[:n], name])

    return joined.mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField(name, T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
