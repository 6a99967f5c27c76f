"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Two sets are similar if they share at least T shingles, where T depends on their sizes. Tasks find
such sets by T-occurrence search over posting lists (`divide_skip`). The surrounding steps colocate
candidate sets without losing any similar pair:

1. Documents with identical sets are deduplicated, with the lowest id as the representative.
2. A set is pruned if too many of its shingles are singletons, which occur in no other set.
3. The remaining sets sort their shingles by posting list length. Similar sets are then guaranteed
   to share one of their shortest lists (prefix filtering).
4. Each such list is assigned to the group of its most central member, the anchor, so
   near-duplicates, which share dozens of lists, end up in one group or a few.
5. A large group is split into chunks. Near-duplicates are linked within each chunk, and across
   chunks through the anchor. Only sets left outside the largest component probe the whole group.

A task never holds more than two chunks, regardless of how many documents are similar.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from pulsegrid.llm.arrays import from_lists, lengths_to_offsets, get_value_indices
from pulsegrid.llm.components import connected_components
from pulsegrid.llm.divide_skip import InvertedIndex
from pulsegrid.llm.joins import (
    NARROW_ROW_BYTES,
    join_wide_table,
    lookup_join,
    semi_join,
    salted_join,
    exclude_documents,
)
from pulsegrid.llm.shingles import (
    count_singleton_shingles,
    shingle_set_summary,
    shingle_set,
)
from pulsegrid.sources.storage import checkpoint

# Fixed cost per set, in shingles, which bounds the number of small sets in a chunk.
_SET_OVERHEAD = 100
# Maximum relative difference in `reach` (the largest size a match can have) within one band.
_BAND_WIDTH = 0.02
# Whether a set could match any of several others, given their minimum size and maximum reach.
_SIZE_FILTER_CONDITION = "reach >= smallest AND size <= farthest"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `n_words` shingles have a Jaccard similarity >= `threshold`.

    `chunk_shingles` only controls how the work is partitioned; it does not affect the result.
    """

    n_words: int = 5
    threshold: float = 0.8
    chunk_shingles: int = 50_000

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0, up to 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the lowest id connected to it.

    Only `doc_id` and the full `text` are read. A text that is null or has no words matches nothing.
    Rows with a null id are skipped, and a duplicate id is counted once, using its largest set.
    """
    catalog = _build_set_catalog(documents, similarity)
    sets = _build_candidate_sets(documents, catalog, similarity)
    members = _assign_groups(sets, similarity)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _search(sets, tiles, similarity, all_pairs=False).select(
            "doc_id", "other_id"
        )

    components = connected_components(find_edges(_build_intra_chunk_blocks(members)))
    flagged_members = _flag_probe_members(members, components)
    if not flagged_members.filter("asks").isEmpty():
        cross_chunk_edges = find_edges(
            _build_cross_chunk_blocks(flagged_members, similarity)
        )
        components = connected_components(cross_chunk_edges.union(components))

    components = components.toDF("representative", "component")
    return lookup_join(catalog, components, "representative", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "representative").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row for the lowest id in each group, plus all rows with a null id.

    For a duplicate id, the row with the largest set is kept, since it was the one compared.
    """
    groups = find_near_duplicate_groups(documents, similarity)
    retained_docs = exclude_documents(
        documents, groups.filter("doc_id != component_id")
    )
    duplicate_ids = (
        documents.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    duplicate_ids = checkpoint(duplicate_ids.select("doc_id"))
    if duplicate_ids.isEmpty():
        return retained_docs
    deduplicated_docs = _deduplicate_by_id(
        semi_join(retained_docs, duplicate_ids), similarity
    )
    return exclude_documents(retained_docs, duplicate_ids).unionByName(
        deduplicated_docs
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the `representative` of each `doc_id`'s set.

    A pair has the lower representative's `doc_id`, the `other_id` and their `jaccard` similarity.
    Unlike `find_near_duplicate_groups`, the output can grow quadratically with group size.
    """
    catalog = _build_set_catalog(documents, similarity)
    sets = _build_candidate_sets(documents, catalog, similarity)
    probes = _assign_groups(sets, similarity).selectExpr(
        "*", "doc_id AS component", "true AS asks"
    )
    pairs = _search(
        sets, _build_cross_chunk_blocks(probes, similarity), similarity, all_pairs=True
    )
    return pairs.distinct(), catalog.select("doc_id", "representative")


def _build_set_catalog(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the set `size`, `representative`, `text_hash` and `n_rows` for each `doc_id`."""
    summary = shingle_set_summary(col("text"), similarity.n_words)
    catalog = _select_texts(documents).select(
        "doc_id", "text_hash", summary.alias("set")
    )
    catalog = catalog.groupBy("doc_id").agg(
        F.max(struct("set.*", "text_hash")).alias("own"), count("*").alias("n_rows")
    )
    catalog = checkpoint(catalog.select("doc_id", "own.*", "n_rows"))
    duplicates = catalog.filter("size > 0").groupBy("digest")
    duplicates = duplicates.agg(
        F.min("doc_id").alias("lowest"), count("*").alias("n")
    ).filter("n > 1")
    representative = coalesce("lowest", "doc_id").alias("representative")
    catalog = lookup_join(catalog, duplicates, "digest", "left")
    return checkpoint(
        catalog.select("doc_id", "size", "text_hash", "n_rows", representative)
    )


def _deduplicate_by_id(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the row per `doc_id` whose text is in the catalog. Other columns break ties."""
    row = struct("*")
    summary = shingle_set_summary(col("text"), similarity.n_words)
    rank = struct(summary.alias("set"), xxhash64("text"), xxhash64(to_json(row)))
    ranked = documents.select("doc_id", row.alias("row"), rank.alias("rank"))
    return (
        ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    columns = col("doc_id").cast("bigint"), "text", xxhash64("text").alias("text_hash")
    return documents.select(*columns).filter("doc_id IS NOT NULL")


def _build_candidate_sets(
    documents: DataFrame, catalog: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return sets that may have a match: `doc_id`, `size` and shared `shingles`, rarest first."""
    texts = _select_texts(documents)
    n_words = similarity.n_words
    singleton_counts = count_singleton_shingles(
        texts, n_words, catalog.agg(F.sum("size")).first()[0] or 0
    )
    # The singleton count of a duplicate id covers all its texts, so it cannot be used for pruning.
    is_prunable = (col("n_private") > _max_missing_shingles(similarity)) & (
        col("n_rows") == 1
    )
    candidates = catalog.filter("doc_id = representative AND size > 0")
    candidates = candidates.join(singleton_counts, "doc_id", "left").filter(
        ~is_prunable.eqNullSafe(True)
    )
    texts = semi_join(texts, candidates.select("doc_id", "text_hash"))

    sets = checkpoint(
        texts.select("doc_id", shingle_set(col("text"), n_words).alias("set"))
    )
    size = F.size("set").cast("bigint").alias("size")
    postings = sets.select("doc_id", size, explode("set").alias("shingle"))
    shingle_counts = checkpoint(postings.groupBy("shingle").count().filter("count > 1"))
    shared = salted_join(postings, shingle_counts, "shingle", counts=shingle_counts)
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    sets = shared.groupBy("doc_id", "size").agg(
        array_distinct(rarest_first).alias("shingles")
    )
    return checkpoint(
        sets.filter(_n_singleton_shingles() <= _max_missing_shingles(similarity))
    )


def _assign_groups(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's `doc_id`, `size` and `reach`, with one row per group it belongs to.

    A group has an `anchor`, which is its most central member, an `anchor_size` and `n_chunks`.
    Centrality is the fraction of a set's shingles that are shared with other sets.
    """
    numerator, denominator = similarity.ratio
    prefix = F.slice(
        "shingles",
        1,
        (_max_missing_shingles(similarity) - _n_singleton_shingles() + 1).cast("int"),
    )
    postings = sets.select(
        "doc_id",
        "size",
        F.size("shingles").cast("bigint").alias("n_shared"),
        posexplode(prefix).alias("place", "shingle"),
    )
    # Positional filter: two sets can only overlap from their first common shingle onward, which
    # gives an upper bound on the size of a matching set.
    max_match_size = expr(
        f"(n_shared - place) * {numerator + denominator} div {numerator} - size"
    )
    most_central = F.min(struct(-col("n_shared") / col("size"), "doc_id", "size"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("count"),
        F.min("size").alias("smallest"),
        F.max(max_match_size).alias("farthest"),
        most_central["doc_id"].alias("anchor"),
        most_central["size"].alias("anchor_size"),
    )
    shingle_stats = checkpoint(
        shingle_stats.filter("count > 1 AND smallest <= farthest")
    )
    postings = salted_join(
        postings, shingle_stats, "shingle", counts=shingle_stats
    ).withColumn("reach", max_match_size)
    members = postings.filter(_SIZE_FILTER_CONDITION).groupBy(
        "anchor", "anchor_size", "doc_id", "size"
    )
    members = checkpoint(members.agg(F.max("reach").alias("reach")))
    groups = members.groupBy("anchor").agg(
        _n_chunks(similarity).alias("n_chunks"), count("*").alias("n")
    )
    return checkpoint(lookup_join(members, groups.filter("n > 1").drop("n"), "anchor"))


def _build_intra_chunk_blocks(members: DataFrame) -> DataFrame:
    """Build blocks, keyed by `tile`, that self-join one chunk's sets plus the group's anchor."""
    block_key = struct("anchor", _own("n_chunks")).alias("tile")
    blocks = members.select(
        block_key, explode(array("doc_id", "anchor")).alias("doc_id")
    ).distinct()
    return blocks.selectExpr(
        "*", "doc_id AS component", "true AS asks", "true AS indexed"
    )


def _flag_probe_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-chunk groups with their `component`.

    `asks` flags the probes: members outside their group's largest component.
    """
    chunked = members.filter("n_chunks > 1").join(
        components.toDF("doc_id", "joined"), "doc_id", "left"
    )
    chunked = chunked.withColumn("component", coalesce("joined", "doc_id"))
    component_sizes = chunked.groupBy("anchor", "component").count()
    largest_component = max_by("component", struct("count", "component")).alias(
        "largest"
    )
    chunked = lookup_join(
        chunked, component_sizes.groupBy("anchor").agg(largest_component), "anchor"
    )
    return checkpoint(
        chunked.selectExpr(
            *members.columns, "component", "component != largest AS asks"
        )
    )


def _build_cross_chunk_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build blocks that compare each probe (`asks`) with all group members within its `reach`.

    Copies that are too heavily edited to match their original can only match the few members that
    are shorter. Probes are therefore bucketed into bands by reach, each with its own chunks.
    """
    level = floor(log(col("reach") / col("anchor_size")) / _BAND_WIDTH)
    members = members.drop("n_chunks")
    probes = members.filter("asks").withColumn(
        "band", struct("anchor", level.alias("level"))
    )
    bands = probes.groupBy("anchor", "band").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        _n_chunks(similarity).alias("n_batches"),
    )
    band_list = collect_list(struct(*bands.drop("anchor").columns)).alias("bands")
    row_bytes = (F.size("bands") + 1) * NARROW_ROW_BYTES
    candidates = lookup_join(
        members, bands.groupBy("anchor").agg(band_list), "anchor", row_bytes=row_bytes
    )
    candidates = candidates.select(*members.columns, inline("bands")).filter(
        _SIZE_FILTER_CONDITION
    )
    layout = candidates.groupBy("band", "n_batches").agg(
        _n_chunks(similarity).alias("n_chunks")
    )

    roles = probes.selectExpr("band", "doc_id", "component", "true AS asks")
    roles = roles.union(candidates.selectExpr("band", "doc_id", "component", "false"))
    chunks = when(col("asks"), _partition_indices("n_chunks")).otherwise(
        array(_own("n_chunks"))
    )
    batches = when(col("asks"), array(_own("n_batches"))).otherwise(
        _partition_indices("n_batches")
    )
    blocks = lookup_join(roles, layout, "band").withColumn("chunk", explode(chunks))
    return blocks.withColumn("batch", explode(batches)).selectExpr(
        "struct(band, chunk, batch) AS tile",
        "doc_id",
        "component",
        "asks",
        "NOT asks AS indexed",
    )


def _search(
    sets: DataFrame, tiles: DataFrame, similarity: SimilarityConfig, all_pairs: bool
) -> DataFrame:
    def find_block_edges(block: pa.Table) -> pa.Table:
        return _search_block(block, similarity.ratio, all_pairs)

    block_sets = join_wide_table(tiles, sets, "doc_id", 2 * NARROW_ROW_BYTES)
    schema = "doc_id bigint, other_id bigint, jaccard double"
    return block_sets.groupBy("tile").applyInArrow(find_block_edges, schema)


def _search_block(block: pa.Table, ratio: tuple[int, int], all_pairs: bool) -> pa.Table:
    """Return edges from probe sets to similar indexed sets.

    Unless `all_pairs` is set, only enough edges to connect their components are returned.
    """
    numerator, denominator = ratio
    ids = block["doc_id"].to_numpy()
    sizes = block["size"].to_numpy()
    components = block["component"].to_numpy().copy()
    shingles, offsets = from_lists(block["shingles"])
    probes, indexed = (
        np.flatnonzero(block[role].to_numpy()) for role in ("asks", "indexed")
    )
    value_indices, n_shared = get_value_indices(offsets, indexed)
    index = InvertedIndex(shingles[value_indices], lengths_to_offsets(n_shared))

    edges = []
    has_probed = np.zeros(len(block), dtype=bool)
    # Probe with the most central sets first, since they match the most sets in one search.
    for probe in probes[np.argsort(-np.diff(offsets)[probes] / sizes[probes])]:
        probe_shingles, has_probed[probe] = (
            shingles[offsets[probe] : offsets[probe + 1]],
            True,
        )
        min_overlaps = -(
            -numerator * (sizes[probe] + sizes[indexed]) // (numerator + denominator)
        )
        in_other_component = components[indexed] != components[probe]
        is_new = ids[indexed] > ids[probe] if all_pairs else in_other_component
        is_candidate = (
            is_new
            & ~has_probed[indexed]
            & (np.minimum(len(probe_shingles), n_shared) >= min_overlaps)
        )
        if not is_candidate.any():
            continue
        matches, overlaps = index.search(
            probe_shingles, int(min_overlaps[is_candidate].min()), is_candidate
        )
        is_similar = overlaps >= min_overlaps[matches]
        matches = indexed[matches[is_similar]]
        overlaps = overlaps[is_similar]
        if not all_pairs:
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            matches = matches[first_indices]
            overlaps = overlaps[first_indices]
        jaccard = overlaps / (sizes[probe] + sizes[matches] - overlaps)
        edges.append((np.full(len(matches), ids[probe]), ids[matches], jaccard))
    columns = zip((ids[:0], ids[:0], np.zeros(0)), *edges)
    return pa.table(
        list(map(np.concatenate, columns)), ["doc_id", "other_id", "jaccard"]
    )


def _max_missing_shingles(similarity: SimilarityConfig) -> Column:
    """Return the maximum number of a set's shingles that a similar set can lack, given `size`."""
    numerator, denominator = similarity.ratio
    return expr(f"size * {denominator - numerator} div {denominator}")


def _n_singleton_shingles() -> Column:
    return col("size") - F.size("shingles")


def _n_chunks(similarity: SimilarityConfig) -> Column:
    return ceil(F.sum(col("size") + _SET_OVERHEAD) / similarity.chunk_shingles)


def _own(n_partitions_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_partitions_col))


def _partition_indices(n_partitions_col: str) -> Column:
    return sequence(lit(0), col(n_partitions_col) - 1)
