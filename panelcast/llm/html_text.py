"""Main text of web pages, by a tree-structured graphical model over their elements.

Every block element and every run of text is a node that either belongs to the main text or does not.  A node's tag,
class names, length and links speak for one or the other, and potentials between parent and child make neighbours
agree.  Where no tag or name is known, length and links decide.  Messages pass up the tree and down again, which gives each node's exact marginal probability given the whole
page.  All potentials are estimated from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import exp, log, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import map_arrow, read_corpus_table
from panelcast.llm.labelled_pages import labelled_pages

INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea",
          "button"}
# Elements that can stand in a head; all others end it, as its end tag may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style",
           "template", "title"}
# Elements that a start tag of the same group ends, unless one of the holders stands between them.
ENDS_ITSELF = {"li": ("li", ("ul", "ol")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)),
               "tr": ("tr", ("table",)), "td": ("td th", ("tr",)), "th": ("td th", ("tr",)), "option": ("option", ("select",))}
#: The attribute that marks main text (1) and other text (0) in labelled pages; it holds for all nodes below.
MARK = "data-main"


class Page(HTMLParser):
    """The nodes of one page in document order: parent, features, text (of text runs) and mark."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.texts, self.marks = [-1], [["root"]], [None], [None]
        self.open: list[tuple[str, int]] = [("", 0)]  # tag and nearest block node
        self.places: dict[str, list[int]] = {}  # where in it each tag is, so that no search depends on the depth
        self.hidden, self.run, self.linked = 0, [], 0
        self.feed(html)
        self.close()
        self.end_run()

    def add(self, features: list[str], text: str | None, mark: str | None) -> int:
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        self.marks.append(self.marks[parent] if mark is None else mark)
        return len(self.parents) - 1

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            length = min(5, len(text.split()).bit_length())
            self.add([f"length {length}", f"links {round(3 * min(1, self.linked / len(text)))}",
                      f"sentence {text[-1] in '.!?…»”'}"], text, None)
        self.run, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self.open[-1][0] == "head":
            self.pop(["head"])
        if tag in VOID:
            if tag == "br":
                self.run.append(" ")
            elif tag == "hr":
                self.end_run()
            return
        if tag in INLINE:
            self.push(tag, self.open[-1][1])
            return
        self.end_run()
        if tag in ENDS_ITSELF:
            group, holders = ENDS_ITSELF[tag]
            self.pop(group.split(), holders)
        elif tag not in HIDDEN:
            self.pop(["p"], ("table", "button", "object"))
        values = dict(attrs)
        names = {f"name {x}" for key in ("class", "id", "role") for x in re.split("[^a-z]+", (values.get(key) or "").lower()) if x}
        self.push(tag, self.add([f"tag {tag}", *sorted(names)], None, values.get(MARK)))
        self.hidden += tag in HIDDEN

    def push(self, tag: str, node: int) -> None:
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, node))

    def innermost(self, tags: tuple[str, ...] | list[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def pop(self, tags: list[str], holders: tuple[str, ...] = ()) -> None:
        """End the innermost open element of these tags with all that it holds."""
        at = self.innermost(tags)
        if at > self.innermost(holders):
            for tag, _ in self.open[at:]:
                self.places[tag].pop()
                self.hidden -= tag in HIDDEN
            del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            if tag not in INLINE:
                self.end_run()
            self.pop([tag])

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.pop(["head"])
        if not self.hidden:
            self.run.append(data)
            if self.places.get("a"):
                self.linked += len(data.strip())


class ContentModel:
    """Potentials estimated from labelled pages: first by counting, with a half added to every count; then each
    feature's weight climbs the likelihood of the labels, whose slope is the label less the node's marginal."""

    def __init__(self, pages: list[str], steps: int = 100, rate: float = 0.05):
        seen, pairs, nodes = (Counter(), Counter()), Counter(), Counter()
        parsed = [(page, [int(mark == "1") for mark in page.marks]) for page in map(Page, pages)]
        for page, labels in parsed:
            for at, label in enumerate(labels):
                nodes[label] += 1
                seen[label].update(page.features[at])
                if at:
                    pairs[labels[page.parents[at]], label] += 1
        self.weight = {f: log((seen[1][f] + 0.5) / (nodes[1] + 1)) - log((seen[0][f] + 0.5) / (nodes[0] + 1))
                       for f in seen[0].keys() | seen[1].keys()}
        self.pair = [[log((pairs[a, b] + 0.5) / (pairs[a, 0] + pairs[a, 1] + 1)) for b in (0, 1)] for a in (0, 1)]
        for _ in range(steps):
            for page, labels in parsed:
                for features, label, share in zip(page.features, labels, self.marginals(page)):
                    for feature in features:
                        self.weight[feature] += rate * (label - share)

    def marginals(self, page: Page) -> list[float]:
        """Probability of each node to be main text, by one pass of messages up the tree and one down."""
        n = len(page.parents)
        # All messages are log-odds; own[i] gathers the evidence of node i and of everything below it.
        own = [sum(self.weight.get(f, 0.0) for f in features) for features in page.features]
        up = [0.0] * n
        for i in range(n - 1, 0, -1):
            up[i] = self._through(own[i], self.pair[1]) - self._through(own[i], self.pair[0])
            own[page.parents[i]] += up[i]
        total = own[:]
        for i in range(1, n):
            above = total[page.parents[i]] - up[i]
            total[i] += self._through(above, (self.pair[0][1], self.pair[1][1])) \
                - self._through(above, (self.pair[0][0], self.pair[1][0]))
        return [1 / (1 + exp(-max(-700.0, min(700.0, x)))) for x in total]

    @staticmethod
    def _through(odds: float, pair: tuple[float, float] | list[float]) -> float:
        """Log of the pair potentials summed over a neighbour with these log-odds."""
        a, b = pair[0], pair[1] + odds
        return max(a, b) + log1p(exp(-abs(a - b)))

    def text(self, html: str) -> str:
        page = Page(html)
        return "\n".join(text for text, share in zip(page.texts, self.marginals(page)) if text and share > 0.5)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: its main text, one line for each block.

    Character references are decoded and white space inside a block becomes one space.  A page without main text, an
    empty page and a null one have an empty text.
    """
    model = ContentModel(labelled_pages())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.text(html.as_py() or "") for html in batch["html"]], pa.string())
            yield pa.record_batch([batch["page_id"], batch["url"], found], ["page_id", "url", "text"])

    return map_arrow(pages.select(F.col("page_id").cast("long"), "url", "html"), work,
                     "page_id long, url string, text string")


def corpus_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return extract_text(read_corpus_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
