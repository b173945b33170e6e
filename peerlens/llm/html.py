"""Extracts the main text of web pages by a minimum cut between content and boilerplate.

A page is a list of blocks: the text between two block-level tags. Each block is tied to a source (content) and to a
sink (boilerplate), with capacities that are the costs of taking it for the other kind. Blocks that follow each other,
and blocks of one parent element, are tied by smoothness edges, so that neighbours tend to share a label. The maximum
flow from source to sink then separates the two kinds at the least cost.

The costs come from a logistic classifier of a block's text and links, and from names: the innermost element around it
whose tag, class, id or role tells its purpose, like ``article``, ``nav`` or ``comments``. Such names are also what the
classifier learns from, on a bounded sample of blocks, so that it can judge pages without them.

Scripts, styles, comments in the markup and form fields are never text. Character references are decoded, white space in
a block becomes one space, and blocks are joined by line feeds. Null and empty pages, and pages without content, have
an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.labelled import fit_logistic
from peerlens.sources.tables import table_path

TRAINING_BLOCKS = 50_000
#: Costs in nats: of going against a name, the most for going against the classifier, of parting neighbours and siblings.
NAMED, JUDGED, NEXT, SIBLING = 9.0, 4.0, 0.5, 1.0

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|select|button|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr"}
#: What closes an open paragraph or item when its own end tag is missing.
CLOSES = {"li": {"li", "p"}, "dt": {"dd", "dt", "p"}, "dd": {"dd", "dt", "p"}, "tr": {"tr", "p"}}
CONTENT = set("article main content post entry story maincontent articlebody".split())
BOILERPLATE = set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disclaimer dialog footer form gdpr header login masthead menu modal nav navbar navigation navigator newsletter notice notices "
    "pagination pager popup promo promotion reader recommended related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split())


def purpose(tag: str, attributes: str, outer: int) -> int:
    """1 for an element that holds content, -1 for boilerplate, else that of the element around it."""
    names = {tag}
    for found in NAMES.findall(attributes) if "=" in attributes else ():
        names.update(x.lower() for x in NAME.findall("".join(found)))
    if names & BOILERPLATE and not (tag == "header" and outer == 1) and tag not in ("body", "html"):
        return -1
    return 1 if names & CONTENT and outer != -1 and tag not in ("body", "html") else outer


def page_blocks(page: str) -> list[tuple[str, int, int, list[float]]]:
    """Each block's text, purpose by name, parent element and what the classifier sees."""
    blocks, parts, linked, links = [], [], 0, 0
    open_, parent, at, elements = [("", 0, 0)], 0, 0, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            tag, named, _ = open_[-1]
            words = text.count(" ") + 1
            marks = sum(map(text.count, ".,;:?!"))
            sees = [math.log(words), min(1.0, linked / len(text)), marks / words, float(text[-1] in ".?!:…"), float(tag == "li"), float(tag[:1] == "h" and tag[1:].isdigit()), min(20.0, len(text) / words) / 10]
            blocks.append((text, named, parent, sees))
        linked = 0

    for found in MARKUP.finditer(page):
        text = page[at : found.start()]
        at = found.end()
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        raw, end, tag, attributes = found.groups()
        if raw or not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if end else 1
        elif tag == "br" or tag in ("td", "th"):
            parts.append(" ")
        elif tag in BLOCKS:
            finish()
            if end:
                if any(x[0] == tag for x in open_):
                    while open_.pop()[0] != tag:
                        pass
            elif tag not in VOID:
                while open_[-1][0] in CLOSES.get(tag, {"p"}):
                    open_.pop()
                elements += 1
                open_.append((tag, purpose(tag, attributes, open_[-1][1]), elements))
            parent = next((x[2] for x in reversed(open_) if x[0] not in ("p", "li", "dt", "dd", "tr") and not x[0][1:].isdigit()), 0)
    parts.append(page[at:])
    finish()
    return blocks


def content_side(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in the minimum cut; ``costs`` are capacities from it, or to the sink if negative.

    The flow is pushed along shortest augmenting paths.
    """
    excess, near = list(costs), [{} for _ in costs]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    while True:
        before = {i: i for i, x in enumerate(excess) if x > 1e-9}
        queue, end = list(before), None
        for i in queue:
            if excess[i] < -1e-9:
                end = i
                break
            for j, capacity in near[i].items():
                if capacity > 1e-9 and j not in before:
                    before[j] = i
                    queue.append(j)
        if end is None:
            return [i in before for i in range(len(costs))]
        path = [end]
        while before[path[-1]] != path[-1]:
            path.append(before[path[-1]])
        flow = min(excess[path[-1]], -excess[end], *(near[b][a] for a, b in zip(path, path[1:])))
        excess[path[-1]] -= flow
        excess[end] += flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] += flow


def main_text(page: str | None, weights: list[float]) -> str:
    """The page's content blocks, one a line."""
    blocks = page_blocks(page or "")
    costs, edges, last = [], [], {}
    for i, (_, named, parent, sees) in enumerate(blocks):
        judged = sum(map(float.__mul__, weights, sees), weights[-1])
        costs.append(NAMED * named + max(-JUDGED, min(JUDGED, judged)))
        if i:
            edges.append((i - 1, i, NEXT))
        if parent in last:
            edges.append((last[parent], i, SIBLING))
        last[parent] = i
    return "\n".join(block[0] for block, kept in zip(blocks, content_side(costs, edges)) if kept)


def _named_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(named, sees) for page in batch.column("html").to_pylist() for _, named, _, sees in page_blocks(page or "") if named]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.float64()))], ["named", "sees"])


def train_block_classifier(pages: DataFrame, most: int = TRAINING_BLOCKS) -> list[float]:
    """Weights for what is seen of a block, and the intercept; zeros if names tell of one kind only."""
    rows = pages.select(F.col("html").cast("string").alias("html")).mapInArrow(_named_blocks, "named int, sees array<double>").limit(most).toArrow()
    named, sees = rows.column("named").to_numpy(), rows.column("sees").to_pylist()
    if len(set(named.tolist())) < 2:
        return [0.0] * (8 if not sees else len(sees[0]) + 1)
    return fit_logistic(np.array(sees), (named > 0).astype(float), ridge=1.0).tolist()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The pages' other columns, with the main ``text`` in place of ``html``."""
    weights = train_block_classifier(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page, weights) for page in batch.column("html").to_pylist()], pa.string())
            rest = batch.drop_columns(["html"])
            yield pa.RecordBatch.from_arrays([*rest.columns, texts], [*rest.schema.names, "text"])

    kept = pages.drop("text").withColumn("html", F.col("html").cast("string"))
    schema = kept.drop("html").withColumn("text", F.lit("")).schema
    return kept.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
