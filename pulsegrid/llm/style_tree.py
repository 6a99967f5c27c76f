"""Main-text extraction with site style trees.

The pages of a host are merged into one tree, with one node per element path. A site's template has
the same style and text on every page, so a node's importance is the entropy of its presentation and
content across pages. Subtrees with no important node are pruned. See Yi, Liu and Li, "Eliminating
Noisy Information in Web Pages for Data Mining" (2003).

Entropy cannot detect reader comments, which vary as much as articles do, or boilerplate on hosts
with only a few pages. Subtrees are therefore also pruned if their markup indicates boilerplate.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    log,
    lower,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from pulsegrid.llm.arrays import slice_texts
from pulsegrid.llm.dom import Element, Page, fingerprint, parse_html
from pulsegrid.llm.joins import NARROW_ROW_BYTES, lookup_join
from pulsegrid.llm.words import sanitize_text, apply_text_udf
from pulsegrid.sources.storage import checkpoint

# The paper's attenuating factor: each extra style shifts weight from a node's children to the node.
_ATTENUATION = 0.9
# Divides the pruning threshold inside a marked-up article, making pruning more conservative.
_ARTICLE_BOOST = 4
_LINK_DENSITY_THRESHOLD = 0.8
_ROOT_KEY = 0
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
_OBSERVATION_COLUMNS = ("site", "node", "feature", "length", "n_pages")
_NODE_COLUMNS = ("node", "n_styles", "presentation", "content")
# Trees with up to this many nodes are joined to each page in full, avoiding an extra HTML parse.
_WHOLE_TREE_NODES = 512


def learn_style_trees(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Build each host's style tree from `url` and `html`, with one row per `site` and `node`.

    `site` is a hash of the host. Each node has `n_styles` plus `presentation` and `content`
    importance scores from 0 to 1. Every node found on at least `min_pages` pages is included,
    regardless of the host's size. A host's pages are never collected into a single task.
    """
    site_pages = _with_site(pages).filter("site IS NOT NULL").select("site", "html")
    counts = site_pages.mapInArrow(
        _count_node_features,
        ", ".join(f"{name} bigint" for name in _OBSERVATION_COLUMNS),
    )
    counts = counts.groupBy(*_OBSERVATION_COLUMNS[:-1]).agg(F.sum("n_pages").alias("n"))
    is_style = col("length") == 0
    n = col("n")
    length = col("length")
    n_pages = F.sum(when(is_style, n))
    # Entropy of a node's styles, normalised by its maximum (a different style on every page).
    presentation = 1 - F.sum(when(is_style, n * log(n))) / (n_pages * log(n_pages))
    # A block on n pages has entropy log n. Weighting each occurrence by exp(-entropy) counts it
    # once: rotating texts score lower as a site grows, and duplicates lower it only proportionally.
    novelty = F.sum(length) / F.sum(when(~is_style, length * n))
    content = coalesce((novelty * n_pages - 1) / (n_pages - 1), lit(1.0))
    has_min_pages = n_pages >= max(min_pages, 2)
    nodes = counts.groupBy("site", "node").agg(
        count_if(is_style).alias("n_styles"),
        when(has_min_pages, F.round(presentation, 9)).alias("presentation"),
        when(has_min_pages, F.round(content, 9)).alias("content"),
    )
    return checkpoint(nodes.filter("content IS NOT NULL"))


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    threshold: float = 0.5,
    use_markup: bool = True,
) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text` (its retained blocks, space-separated).

    By default, `trees` are learned from `pages`. A subtree is pruned if none of its elements
    reaches `threshold` times the importance of the page's main text. The cutoff is relative so that
    duplicate pages keep their text. If `use_markup` is false, only entropy is used.

    Null HTML yields empty text. Pages without a host are pruned by markup alone. Duplicate input
    rows each produce an output row.
    """
    trees = learn_style_trees(pages) if trees is None else trees
    large_sites = trees.groupBy("site").agg(
        (count("*") > _WHOLE_TREE_NODES).alias("is_large")
    )
    large_sites = large_sites.filter("is_large")
    df = _with_site(pages, col("page_id").cast("bigint"), col("url"))
    df = lookup_join(df, large_sites, "site", "left")
    # Hash collisions within a host are harmless: the pages just receive each other's nodes too.
    tree_key = concat_ws(":", "site", when(col("is_large"), xxhash64("html")))
    df = df.withColumn("tree_key", tree_key)

    small_trees = lookup_join(trees, large_sites, "site", "left").filter(
        "is_large IS NULL"
    )
    small_trees = small_trees.select(
        col("site").cast("string").alias("tree_key"), *_NODE_COLUMNS
    )
    nodes = small_trees.union(_lookup_page_nodes(df.filter("is_large"), trees))
    tree_lookup = nodes.groupBy("tree_key").agg(
        collect_list(struct(*_NODE_COLUMNS)).alias("tree")
    )
    df = lookup_join(
        df, tree_lookup, "tree_key", "left", (size("tree") + 1) * NARROW_ROW_BYTES
    )
    pruner = _Pruner(threshold, use_markup)
    return df.mapInArrow(pruner.extract, "page_id bigint, url string, text string")


def _with_site(pages: DataFrame, *extra_columns: Column) -> DataFrame:
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    site = when(host != "", xxhash64(host))
    return pages.select(
        *extra_columns, site.alias("site"), sanitize_text("html").alias("html")
    )


def _lookup_page_nodes(pages: DataFrame, trees: DataFrame) -> DataFrame:
    """For each `tree_key`, return the nodes of the host's tree that occur on that page."""
    keys = apply_text_udf(_extract_node_keys, "array<bigint>", col("html"))
    pages = checkpoint(pages.select("tree_key", "site", keys.alias("keys")).distinct())
    page_nodes = pages.select("tree_key", "site", explode("keys").alias("node"))
    join_key = struct("site", "node").alias("place")
    matched = lookup_join(
        page_nodes.select("tree_key", join_key),
        trees.select(join_key, *_NODE_COLUMNS),
        "place",
    )
    return matched.select("tree_key", *_NODE_COLUMNS)


def _extract_node_keys(htmls: pa.Array) -> pa.Array:
    keys = [
        sorted({element.key for element in parse_html(html).elements})
        for html in htmls.to_pylist()
    ]
    return pa.array(keys, pa.list_(pa.int64()))


def _count_node_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pages on which each node has each text block or style. Styles have length 0."""
    for batch in batches:
        for row_slice in slice_texts(batch["html"]):
            counts = Counter()
            for site, html in zip(
                *(column.to_pylist() for column in batch[row_slice].columns)
            ):
                page = parse_html(html)
                counts.update(
                    (site, node, style, 0) for node, style in page.styles().items()
                )
                counts.update(
                    {
                        (site, node.key, fingerprint(text), len(text))
                        for node, text in page.blocks
                    }
                )
            columns = [*zip(*counts), counts.values()]
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in columns], list(_OBSERVATION_COLUMNS)
            )


@dataclass(frozen=True)
class _Pruner:
    threshold: float
    use_markup: bool

    def extract(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["html"]):
                rows, trees, texts = batch[row_slice], {}, []
                for key, html, tree in zip(
                    rows["tree_key"].tolist(), rows["html"], rows["tree"]
                ):
                    if key not in trees:
                        trees[key] = {node["node"]: node for node in tree.as_py() or []}
                    texts.append(self._main_text(parse_html(html.as_py()), trees[key]))
                texts = pa.array(texts, pa.string())
                yield rows.select(["page_id", "url"]).append_column("text", texts)

    def _main_text(self, page: Page, tree: dict[int, dict]) -> str:
        importance, subtree_max = {}, {}
        for element in reversed(page.elements):
            scored_children = [
                child for child in element.children if child in importance
            ]
            if scored_children or element.n_characters:
                child_scores = [importance[child] for child in scored_children]
                importance[element] = _composite_importance(
                    element, tree.get(element.key), child_scores
                )
                subtree_max[element] = max(
                    [
                        importance[element],
                        *(subtree_max[child] for child in scored_children),
                    ]
                )

        boilerplate, has_article = (
            _find_boilerplate(page) if self.use_markup else (set(), False)
        )
        blocks = [
            (element, text)
            for element, text in page.blocks
            if element not in boilerplate
        ]
        # The main text is in the node with the largest importance-weighted text length.
        weighted_lengths = Counter()
        for element, text in blocks:
            weighted_lengths[element.key, importance[element]] += importance[
                element
            ] * len(text)
        _, main_importance = max(
            weighted_lengths, key=weighted_lengths.get, default=(_ROOT_KEY, 0)
        )
        cutoff = (
            self.threshold * main_importance / (_ARTICLE_BOOST if has_article else 1)
        )
        return " ".join(
            text for element, text in blocks if subtree_max[element] >= cutoff
        )


def _composite_importance(
    element: Element, node: dict | None, scores: list[float]
) -> float:
    """Compute an element's importance from its node's presentation, its text and its children."""
    if node is None:
        return 1.0
    scores = [*scores, node["content"]] if element.n_characters else scores
    weight = _ATTENUATION ** node["n_styles"]
    return (1 - weight) * node["presentation"] + weight * sum(scores) / len(scores)


def _find_boilerplate(page: Page) -> tuple[set[Element], bool]:
    """Return the boilerplate elements identified by markup, and whether an article is marked up."""
    marked = _find_marked_subtrees(page)
    sizes, main_containers = _compute_subtree_sizes(
        [element for element in page.elements if element not in marked]
    )
    for tag in ("article", "main"):
        landmarks = {
            element for element in sizes if element.tag == tag and sizes[element]
        }
        if (
            landmarks & main_containers
            or 3 * sum(map(sizes.get, landmarks)) > sizes[page.elements[0]]
        ):
            return (
                marked | (set(page.elements) - _collect_subtrees(page, landmarks)),
                True,
            )
    return (
        marked
        | {
            e
            for e in page.elements
            if e.n_linked > _LINK_DENSITY_THRESHOLD * e.n_characters
        },
        False,
    )


def _find_marked_subtrees(page: Page) -> set[Element]:
    """Find subtrees marked as boilerplate, ignoring layout wrappers of the title and most text."""
    sizes, main_containers = _compute_subtree_sizes(page.elements)
    wrappers = {
        element
        for element in main_containers
        if 2 * sizes[element] > sizes[page.elements[0]]
    }
    marked = {element for element in page.elements if element.is_furniture}
    return _collect_subtrees(page, marked - wrappers)


def _compute_subtree_sizes(
    elements: list[Element],
) -> tuple[dict[Element, int], set[Element]]:
    """Return each subtree's text length, and the elements that are or contain an `h1` or `main`."""
    sizes = {element: element.n_characters for element in elements}
    main_containers = set()
    for element in reversed(elements[1:]):
        sizes[element.parent] += sizes[element]
        if element in main_containers or element.tag in ("h1", "main"):
            main_containers |= {element, element.parent}
    return sizes, main_containers


def _collect_subtrees(page: Page, roots: set[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in page.elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements
