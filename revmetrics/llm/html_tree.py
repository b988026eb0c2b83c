"""Main-text extraction from web pages with a tree-structured graphical model.

Every block element of a page is a variable: main text, a frame around it, or neither. Its tag, its
class and id words and the look of its own text speak for one or the other, and
a potential ties it to its parent. Sum-product messages, first from the leaves
to the root and then back, give each element its marginal, so an advert inside
an article and a short line of an article are both judged with what surrounds
them. All tables are counts over labelled pages.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmetrics.llm.labelled_pages import PAGES
from revmetrics.llm.rows import map_arrow, sliced

# Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript head title svg math iframe object select option "
                   "button textarea canvas audio video".split())
# Elements that run within a line of text; all others form blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby "
                   "rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key ends an open element of the value first.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "tbody": {"tr", "td", "th", "thead", "tbody"}}
# Implied ends do not reach past these.
SCOPES = frozenset("ul ol dl table article section div main body html".split())
SCOPE = "any scope"
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MARK = "data-main"
# Labels of a block: boilerplate, a frame around main text, main text.
OTHER, AROUND, MAIN = LABELS = (0, 1, 2)


class Block:
    """One block element: its place in the tree, its features and its own text."""

    __slots__ = ("link", "main", "parent", "signs", "size", "tag", "text")

    def __init__(self, tag: str, parent: int, signs: tuple[str, ...], main: bool) -> None:
        self.tag, self.parent, self.signs, self.main = tag, parent, signs, main
        self.size = self.link = 0
        self.text = False


class PageTree(HTMLParser):
    """Reads a page into its block elements and the runs of text that they own."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("page", -1, ("tag page",), False)]
        self.open = [0]
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag lies, and SCOPE any of SCOPES
        self.runs: list[tuple[int, list[str]]] = []
        self.silent: list[str] = []
        self.links = 0

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end  # an open comment runs to the end

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            elif tag == "body" and self.silent[-1] == "head":
                self.silent.clear()
            else:
                return
        if tag in SILENT:
            if tag not in self.silent:
                self.silent.append(tag)
            return
        if tag in INLINE:
            self.links += tag == "a"
            return
        if tag in VOID:
            self.handle_data(" ")
            return
        self.links = 0
        self._end_implied({"p"} | ENDS.get(tag, set()))
        given = dict(attrs)
        names = NAME_WORDS.findall(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}")
        parent = self.open[-1]
        main = given[MARK] == "1" if MARK in given else self.blocks[parent].main
        for name in (tag, SCOPE) if tag in SCOPES else (tag,):
            self.places[name].append(len(self.open))
        self.open.append(len(self.blocks))
        self.blocks.append(Block(tag, parent, (f"tag {tag}", f"in {self.blocks[parent].tag} {tag}", *{f"name {n.lower()}" for n in names}), main))

    def _close(self, place: int) -> None:
        """End the element at a place in ``open`` and all within it."""
        for block in self.open[place:]:
            tag = self.blocks[block].tag
            self.places[tag].pop()
            if tag in SCOPES:
                self.places[SCOPE].pop()
        del self.open[place:]

    def _end_implied(self, tags: set[str]) -> None:
        """End the open elements of these tags that lie within the innermost scope."""
        scope = self.places[SCOPE][-1] if self.places[SCOPE] else 0
        inner = [places[k] for tag in tags if (k := bisect(places := self.places[tag], scope)) < len(places)]
        if inner:
            self._close(min(inner))

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        if self.places[tag]:
            self._close(self.places[tag][-1])
            self.links = 0

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        owner = self.open[-1]
        if not self.runs or self.runs[-1][0] != owner:
            self.runs.append((owner, []))
        self.runs[-1][1].append(data)
        block, n = self.blocks[owner], len(data.strip())
        block.size += n
        block.link += n * bool(self.links)
        block.text |= any(mark in data for mark in ".,;:!?")


def page_tree(html: str) -> PageTree:
    tree = PageTree()
    tree.feed(html)
    tree.close()
    return tree


def features(block: Block) -> tuple[str, ...]:
    """What speaks for a block: tag, class and id words, and the look of its own text.

    Links, length and punctuation go together, so they form one feature.
    """
    if not block.size:
        return block.signs
    links = "links" if 2 * block.link > block.size else "words"
    return (*block.signs, f"text {links} {min(3, block.size.bit_length() // 3)} {block.text}")


def block_labels(blocks: list[Block]) -> list[int]:
    """OTHER, AROUND or MAIN for each block of a labelled page."""
    labels = [MAIN if b.main else OTHER for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        if labels[i] and not labels[blocks[i].parent]:
            labels[blocks[i].parent] = AROUND
    return labels


def _scaled(x: list[float]) -> list[float]:
    top = max(x)
    return [max(v / top, 1e-200) for v in x]


@dataclass(frozen=True)
class PageModel:
    """Feature likelihoods by label and parent-child potentials, both from labelled pages."""

    likelihood: dict[str, list[float]]
    potential: list[list[float]]

    @classmethod
    def from_counts(cls, counts: dict[tuple[str, int], int]) -> PageModel:
        """``counts``: how often each feature, and each parent label, met each label."""
        totals = [counts.get(("blocks", y), 0) + 2 for y in LABELS]
        likelihood = {s: [(counts.get((s, y), 0) + 0.5) / totals[y] for y in LABELS]
                      for s in {s for s, _ in counts if not s.startswith(("blocks", "under"))}}
        potential = []
        for parent in LABELS:
            row = [counts.get((f"under {parent}", y), 0) + 0.05 for y in LABELS]
            potential.append([n / sum(row) for n in row])
        return cls(likelihood, potential)

    def marginals(self, blocks: list[Block]) -> list[float]:
        """The probability of each block to be main text, by sum-product over the tree."""
        n, table = len(blocks), self.potential
        up = []
        for block in blocks:
            own = [1.0, 1.0, 1.0]
            for sign in features(block):
                if known := self.likelihood.get(sign):
                    own = [own[0] * known[0], own[1] * known[1], own[2] * known[2]]
            up.append(_scaled(own))
        message = [[1.0, 1.0, 1.0]] * n
        for i in range(n - 1, 0, -1):
            x, parent = up[i], blocks[i].parent
            message[i] = m = _scaled([t[0] * x[0] + t[1] * x[1] + t[2] * x[2] for t in table])
            up[parent] = _scaled([u * v for u, v in zip(up[parent], m, strict=True)])
        belief = up[:]
        for i in range(1, n):
            # what the parent believes without this child's own message
            rest = _scaled([u / v for u, v in zip(belief[blocks[i].parent], message[i], strict=True)])
            belief[i] = _scaled([up[i][y] * sum([rest[k] * table[k][y] for k in LABELS]) for y in LABELS])
        return [x[MAIN] / sum(x) for x in belief]


def label_counts(html: str) -> Counter[tuple[str, int]]:
    """The counts of one labelled page that ``PageModel.from_counts`` adds up."""
    blocks = page_tree(html).blocks
    labels = block_labels(blocks)
    counts: Counter[tuple[str, int]] = Counter()
    for block, label in zip(blocks[1:], labels[1:], strict=True):
        counts.update([(s, label) for s in ("blocks", f"under {labels[block.parent]}", *features(block))])
    return counts


def train_page_model(pages: DataFrame, html_col: str = "html") -> PageModel:
    """Count features over pages whose main text is marked with ``data-main``.

    The counts are summed by Spark; what reaches its driver is one row for each
    distinct tag, class word and bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in sliced(batches, "html"):
            total: Counter[tuple[str, int]] = Counter()
            for html in texts:
                total.update(label_counts(html))
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in total]), pa.array([y for _, y in total], type=pa.int32()),
                 pa.array(list(total.values()), type=pa.int64())], names=["sign", "label", "n"])

    rows = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).alias("html"))
    sums = map_arrow(rows, count, "sign string, label int, n long").groupBy("sign", "label").agg(F.sum("n"))
    return PageModel.from_counts({(sign, label): n for sign, label, n in sums.collect()})


def labelled_pages(spark: SparkSession) -> DataFrame:
    """The labelled pages that come with the library."""
    return spark.createDataFrame([(html,) for html in PAGES], "html string")


def main_text(html: str | None, model: PageModel) -> str:
    """The text of a page's main blocks in page order, white space folded."""
    if not html:
        return ""
    tree = page_tree(html)
    keep = model.marginals(tree.blocks)
    return " ".join(filter(None, [" ".join("".join(run).split()) for i, run in tree.runs if keep[i] >= 0.5]))


def extract_text(pages: DataFrame, model: PageModel, *, id_col: str = "page_id",
                 html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Returns one row per input row: page_id and text. A null or empty page gives
    the empty text, and so does a page without main text; repeated rows are read
    one by one. Other columns are not read.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in sliced(batches, "html"):
            found = [main_text(html, model).encode("utf-8", "replace").decode() for html in texts]
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), pa.array(found, type=pa.string())],
                                             names=["page_id", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"))
    return map_arrow(rows, extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, text string")
