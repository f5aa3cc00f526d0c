"""Extract the main text of web pages using boosted trees over DOM nodes and tree-constrained decoding.

The model scores how likely each block element and text node is to contain main text. Thresholding these scores
independently could select a paragraph inside a rejected sidebar, so the whole tree is decoded jointly.
"""

from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from logweir.llm.arrays import (
    to_binary_array,
    flat_bytes,
    to_python_list,
    run_boundaries,
)
from logweir.llm.batches import broadcast_model, map_rows, sanitize_text
from logweir.llm.boosting import Forest, fit_forest
from logweir.llm.dom import Nodes, parse_pages
from logweir.llm.dom_features import Tree, node_features
from logweir.llm.page_layouts import compose_page


def decode_tree(nodes: Nodes, logits: np.ndarray) -> list[bool]:
    """Return the most likely mask where selected nodes have a selected parent and selected elements a selected child.

    A bottom-up pass computes each subtree's best score given that its root is selected: the root's logit plus all
    positive child scores, or the highest child score if none is positive. A top-down pass recovers the selection.
    """
    parents = nodes.parent.tolist()
    scores = logits.tolist()
    gains = [0.0] * len(scores)
    best_child = [None] * len(scores)
    for node in reversed(range(len(scores))):
        if not nodes.texts[node]:
            scores[node] += gains[node] or (
                -np.inf if best_child[node] is None else scores[best_child[node]]
            )
        if (parent := parents[node]) != node:
            gains[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    selected = []
    for node, parent in enumerate(parents):
        is_candidate = scores[node] > 0 or best_child[parent] == node
        selected.append(is_candidate and (parent == node or selected[parent]))
    return selected


def generate_training_pages(
    spark: SparkSession, n_pages: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``html`` and ``main_text`` rows with random layouts, for training without hand-labelled data."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(zip(*map(compose_page, batch["id"].to_pylist()))),
                ["html", "main_text"],
            )

    return spark.range(seed, seed + n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def _label_nodes(pages: pa.Array, main_texts: pa.Array) -> list:
    nodes = parse_pages(to_python_list(pages))
    tree = Tree(nodes)
    main_lines = [set(text.split("\n")) - {""} for text in to_python_list(main_texts)]
    is_main = np.array(
        [
            text in main_lines[page]
            for text, page in zip(nodes.texts, tree.page.tolist())
        ]
    )
    features = node_features(nodes)
    offsets = run_boundaries(tree.page)
    return [
        to_binary_array(offsets * features.shape[1], features),
        to_binary_array(offsets, tree.below(is_main) > 0),
    ]


def fit_extractor(examples: DataFrame, max_pages: int = 2000, seed: int = 0) -> Forest:
    """Train the extractor on ``html`` pages labelled with their ``main_text``, one line per block.

    At most ``max_pages`` pages are sampled by hash, so only their features are collected to the driver.
    """
    texts = examples.select(
        sanitize_text("html").alias("html"),
        sanitize_text("main_text").alias("main_text"),
    )
    hashed = texts.withColumn("hash", xxhash64("html", "main_text"))
    inputs = [col("html"), col("main_text")]
    labelled = map_rows(
        hashed, ["hash"], inputs, _label_nodes, "features binary, targets binary"
    )
    sample = labelled.orderBy("hash").limit(max_pages).toArrow()
    if not len(sample):
        raise ValueError("there are no pages to learn from")
    features, targets = (
        flat_bytes(sample[name].combine_chunks())[1] for name in ("features", "targets")
    )
    return fit_forest(
        features.view(np.float32).reshape(len(targets), -1), targets, seed=seed
    )


def extract_main_text(
    pages: DataFrame, model: Forest, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` of each row's full ``html``, and ``n_chars`` in code points.

    Character references are decoded and whitespace within a block is collapsed to one space. Blocks are joined with
    newlines in document order; ``<br>`` also ends a block. Scripts, styles, controls and hidden elements are excluded.

    Null pages, empty pages and pages without an article produce an empty string. Page length and nesting depth are
    unlimited, and malformed markup is parsed on a best-effort basis. Rows are processed independently, so duplicate
    rows and null ids pass through. Columns outside ``keep`` are dropped, and an output column overwrites a ``keep``
    column of the same name. Empty input returns an empty DataFrame.
    """
    broadcast_forest = broadcast_model(pages.sparkSession, model)

    def extract_batch(html: pa.Array) -> list:
        nodes = parse_pages(to_python_list(html))
        selected = decode_tree(
            nodes, broadcast_forest.value.logits(node_features(nodes))
        )
        spans = pairwise(run_boundaries(Tree(nodes).page).tolist())
        texts = [
            "\n".join(
                filter(None, compress(nodes.texts[start:stop], selected[start:stop]))
            )
            for start, stop in spans
        ]
        return [texts, list(map(len, texts))]

    return map_rows(
        pages,
        keep,
        [sanitize_text("html")],
        extract_batch,
        "text string, n_chars bigint",
    )
