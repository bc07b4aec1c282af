"""Exact Jaccard similarity self-join on word shingles, for grouping near-duplicate documents.

1. Look up the document frequency of every shingle. Shingles that occur once cannot be in an
   intersection, so they are dropped and only contribute to the set size.
2. Collapse documents with the same shared shingles and set size into one node, since they have the
   same similarity to all others. This covers exact duplicates and pages built from one template.
3. Apply prefix filtering: two similar sets must share one of their rarest shingles (the prefix).
   Each prefix shingle maps to a block keyed by one of the nodes that contain it, so
   near-duplicates land in few blocks.
4. In a skewed block, the sets close to the majority shingle set provably all match each other.
   Count them as a clique and compare them only with the sets outside it.
5. Split each block into tiles of bounded size. Join each pair of tiles by dual traversal of their
   signature trees, returning a spanning forest and link counts instead of all matching pairs.
6. Merge the forests across tiles into connected components.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.llm import arrays, components, frames, signature_tree
from thermofleet.llm.chunks import Chunks, read_lookup_results
from thermofleet.llm.texts import Texts, iter_slices
from thermofleet.session import materialize_lookup, task_count

# A set takes one extra slot in its tile per this many shingles.
_SHINGLES_PER_SLOT = 2048

_SETS = (
    "doc_id bigint, place bigint, n_shingles bigint, digest binary, prefix int, "
    "shared array<bigint>, text string"
)
# A node is identified by its first row, so the smallest node identifies its component.
_NODE = "struct<place: bigint, text_hash: bigint, serial: bigint, doc_id: bigint, digest: binary>"
_LINKS = f"node {_NODE}, root {_NODE}, n_links bigint"


def similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_sets: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link and group documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace and A-Z is lowercased. A document with fewer than
    `shingle_words` words has one shingle; null or blank text has none and matches nothing.
    Shingles are compared by 64-bit hash. `tile_sets` limits task memory and does not affect results.

    Each row is treated as a separate document, so duplicate rows link to each other. Rows with a
    null id are linked as usual and sort last.

    Cost is linear for near-duplicates that differ from their common text by at most half the
    allowed difference. Counting the links of a more distant one requires comparing it with its
    whole block, distributed over tiles. Disabling `count_links` gives the same groups but skips
    comparisons between near-duplicates already known to be connected.

    Returns:
        One row per document, with only these columns: `doc_id`, `text_hash`, `n_shingles`,
        `n_links` (number of matching documents, including duplicates), `component_id` (smallest id
        in its connected component) and `is_first` (true for one row per component, with that id).
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100."
        )
    shingle_sets = _build_shingle_sets(documents, shingle_words, percent)
    # Documents in the same node overlap only in their shared shingles and may miss the threshold.
    overlap = F.size("shared").cast("long")
    nodes = frames.checkpoint_and_cleanup(
        shingle_sets.where("prefix > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("place", "text_hash", "serial", "doc_id", "digest")).alias(
                "node"
            ),
            F.count("*").alias("copies"),
            *(
                F.any_value(name).alias(name)
                for name in ("n_shingles", "prefix", "shared")
            ),
        )
        .withColumn("serial", F.col("node.serial"))
        .withColumn(
            "alike", 100 * overlap >= percent * (2 * F.col("n_shingles") - overlap)
        )
    )
    members = _assign_blocks(nodes).withColumns(
        {"root": F.col("serial"), "open": F.lit(True)}
    )
    members = _assign_tiles(members, tile_sets)
    skewed_members = members.where("open_tiles > 1")
    if not skewed_members.count():
        links = _join_tiles(nodes, members, percent)
    else:
        if count_links:
            links = _find_clique_edges(nodes, skewed_members, percent)
            retiled = _retile_skewed_blocks(members, links, tile_sets)
        else:
            links = _join_tiles(
                nodes, members.withColumn("open_tiles", F.lit(1)), percent
            )
            retiled = _retile_skewed_blocks(
                skewed_members, _find_components(links), tile_sets
            )
        links = links.union(_join_tiles(nodes, retiled, percent))
    groups = _expand_to_documents(shingle_sets, nodes, links)
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the first row of each group found by `similar_groups`, preserving all columns."""
    id_col = frames.temp_column_name()
    hash_col = frames.temp_column_name()
    first_rows = similar_groups(documents, count_links=False, **options).where(
        "is_first"
    )
    first_rows = first_rows.select(F.coalesce("doc_id", "text_hash"), "text_hash").toDF(
        id_col, hash_col
    )
    text_hash = F.xxhash64(F.col("text").cast("string"))
    keyed = documents.withColumns(
        {
            id_col: F.coalesce(F.col("doc_id").cast("long"), text_hash),
            hash_col: text_hash,
        }
    )
    deduped = keyed.join(first_rows, [id_col, hash_col], "left_semi").dropDuplicates(
        [id_col, hash_col]
    )
    return deduped.drop(id_col, hash_col)


def _hash_shingles(column: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct shingles per text and a flat array of their hashes."""
    set_sizes, set_hashes = [], []
    for row_slice in iter_slices(column):
        words = Texts.of(column[row_slice]).lower().words()
        # Zero-pad short texts to the length of one shingle.
        lengths = np.where(words.counts > 0, np.maximum(words.counts, size), 0)
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        counts = np.maximum(lengths - size + 1, 0)
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[arrays.concat_ranges(starts, words.counts)] = words.hashes()
        hashes = arrays.mix(
            arrays.rolling_hash(padded, size)[arrays.concat_ranges(starts, counts)]
        )
        row_ids = arrays.segment_ids(counts)
        unique_idx = np.sort(
            np.unique(hashes + row_ids.view(np.uint64), return_index=True)[1]
        )
        set_sizes.append(np.bincount(row_ids[unique_idx], minlength=len(counts)))
        set_hashes.append(hashes[unique_idx])
    return np.concatenate(set_sizes), np.concatenate(set_hashes)


def _build_shingle_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Compute each document's `shared` shingles, rarest first, and its `prefix` length.

    If every prefix shingle occurs only once, the document cannot match and `shared` is empty.
    """

    def build_chunk_sets(chunk: pa.Table, lookup_results: pa.Table) -> tuple:
        sizes, hashes = _hash_shingles(chunk["text"], size)
        doc_freq = read_lookup_results(lookup_results, np.uint32)[
            np.unique(hashes, return_inverse=True)[1]
        ]
        offsets = arrays.lengths_to_offsets(sizes)
        row_ids = arrays.segment_ids(sizes)
        n_shared = arrays.segment_sum(doc_freq > 1, offsets)
        min_overlap = -(-percent * sizes // 100)
        prefix_lengths = np.where(
            sizes > 0, np.maximum(n_shared - min_overlap + 1, 0), 0
        )
        indices = np.flatnonzero((doc_freq > 1) & (prefix_lengths > 0)[row_ids])
        shared = hashes[
            indices[np.lexsort((hashes[indices], doc_freq[indices], row_ids[indices]))]
        ]
        shared_offsets = arrays.lengths_to_offsets(n_shared * (prefix_lengths > 0))
        sums = [
            arrays.segment_sum(x, shared_offsets, np.uint64)
            for x in (shared, arrays.mix(shared))
        ]
        digests = np.column_stack([*sums, sizes.view(np.uint64)])
        return (
            chunk["row"].combine_chunks().field(0),
            chunk["place"],
            sizes,
            arrays.to_binary_array(3 * np.arange(len(offsets)), digests.ravel()),
            prefix_lengths,
            arrays.to_lists(shared_offsets, shared.view(np.int64)),
            chunk["text"],
        )

    chunks = Chunks.of(documents.select(F.col("doc_id").cast("long"), "text"))
    counts = chunks.frequencies(
        lambda column: arrays.distinct_counts(_hash_shingles(column, size)[1])
    )
    shingle_sets = chunks.visit(counts, build_chunk_sets, _SETS)
    key_columns = {
        "text_hash": F.xxhash64("text"),
        "serial": F.monotonically_increasing_id(),
    }
    return frames.checkpoint_and_cleanup(
        shingle_sets.withColumns(key_columns).drop("text")
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Return one row per node (`serial`) and `block`, with the node's full list of `blocks`."""
    slots = 1 + F.floor(F.size("shared") / _SHINGLES_PER_SLOT)
    shingle = F.explode(F.slice("shared", 1, F.col("prefix")))
    prefixes = nodes.select(
        "serial", "prefix", slots.alias("slots"), shingle.alias("shingle")
    )
    # Among near-duplicates, the longest prefix tends to contain all the other prefixes.
    rank = F.shiftleft(F.col("prefix").cast("long"), 32) + F.hash("serial")
    block_keys = prefixes.groupBy("shingle").agg(
        F.max_by("serial", rank).alias("block"), F.count("*").alias("holders")
    )
    members = (
        prefixes.join(
            frames.checkpoint_and_cleanup(block_keys.where("holders > 1")), "shingle"
        )
        .groupBy("serial", "slots")
        .agg(F.collect_set("block").alias("blocks"))
    )
    return frames.checkpoint_and_cleanup(members).withColumn(
        "block", F.explode("blocks")
    )


def _assign_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Hash each member to a `tile` in its block, with `open` members in the first `open_tiles`."""

    def count_tiles(condition: Column) -> Column:
        slots = F.sum(F.when(condition, F.col("slots")))
        return F.least(F.ceil(slots / tile_sets), F.count_if(condition))

    tile_counts = members.groupBy("block").agg(
        count_tiles(F.col("open")).alias("open_tiles"),
        count_tiles(~F.col("open")).alias("closed_tiles"),
    )
    tile_expr = """IF(open, pmod(xxhash64(serial), open_tiles),
                 open_tiles + pmod(xxhash64(serial), closed_tiles))"""
    large_blocks = materialize_lookup(
        tile_counts.where("open_tiles > 1 OR closed_tiles > 0")
    )
    tiled = members.join(large_blocks, "block", "left").fillna(
        {"open_tiles": 1, "closed_tiles": 0}
    )
    last_tile = F.expr("open_tiles + closed_tiles - 1")
    return tiled.withColumns({"tile": F.expr(tile_expr), "last_tile": last_tile})


def _find_clique_edges(nodes: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """Return the links among nodes close to the centre of their largest skewed block.

    The centre is the set of c shingles found in a majority of the nodes assigned to that block, so
    it is less than twice their mean size. If two sets together lack m of those shingles and have e
    extra ones, their intersection is at least c - m and their union at most c + e. They therefore
    match if each accounts for at most half the difference that `percent` allows.
    """
    primary_blocks = crowded.groupBy("serial").agg(
        F.expr("max((open_tiles, block)).block AS home")
    )
    assigned = nodes.join(primary_blocks, "serial").select(
        "home", "node", "copies", "n_shingles", "shared"
    )
    assigned = frames.checkpoint_and_cleanup(assigned)
    block_sizes = materialize_lookup(
        assigned.groupBy("home").agg(F.count("*").alias("voters"))
    )
    centres = frames.checkpoint_and_cleanup(
        assigned.select("home", F.explode("shared").alias("shingle"))
        .groupBy("home", "shingle")
        .agg(F.count("*").alias("votes"))
        .join(block_sizes, "home")
        .where("2 * votes > voters")
        .groupBy("home")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    size = F.size("centre").cast("long")
    overlap = F.size(F.array_intersect("shared", "centre"))
    distance = 100 * (size - overlap) + percent * (F.col("n_shingles") - overlap)
    cliques = assigned.join(centres, "home").where(
        2 * distance <= (100 - percent) * size
    )
    cliques = frames.checkpoint_and_cleanup(cliques.select("home", "node", "copies"))
    totals = cliques.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    with_totals = cliques.join(materialize_lookup(totals), "home")
    return with_totals.selectExpr("node", "root", "total - copies AS n_links")


def _retile_skewed_blocks(
    members: DataFrame, roots: DataFrame, tile_sets: int
) -> DataFrame:
    """Reassign tiles, marking a skewed block's largest `root` group closed if it fills a tile."""
    roots = roots.selectExpr("node.serial", "root.serial AS known")
    members = members.join(roots, "serial", "left").withColumns(
        {"root": F.coalesce("known", "root"), "crowded": F.col("open_tiles") > 1}
    )
    members = frames.checkpoint_and_cleanup(
        members.select("serial", "slots", "blocks", "block", "root", "crowded")
    )
    group_sizes = (
        members.where("crowded")
        .groupBy("block", "root")
        .agg(F.sum("slots").alias("slots"))
    )
    large_groups = group_sizes.where(F.col("slots") >= tile_sets)
    largest = materialize_lookup(
        large_groups.groupBy("block").agg(F.max_by("root", "slots").alias("largest"))
    )
    members = members.join(largest, "block", "left")
    return _assign_tiles(
        members.withColumn("open", ~F.expr("root <=> largest")), tile_sets
    )


def _join_tiles(nodes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Join each open tile with every tile in its block."""
    other_tiles_expr = "sequence(0, IF(tile < open_tiles, last_tile, open_tiles - 1))"
    keys = ("block", "low", "high")
    build_table = frames.make_table_builder(_LINKS)
    return frames.checkpoint_and_cleanup(
        nodes.join(members.where("open_tiles > 0"), "serial")
        .withColumn("other", F.explode(F.expr(other_tiles_expr)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select(
            *keys, "tile", "blocks", "root", "node", "copies", "n_shingles", "shared"
        )
        .repartition(task_count(nodes.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(
            lambda tile_pair: build_table(*_links(tile_pair, percent)), _LINKS
        )
    )


def _links(tile_pair: pa.Table, percent: int) -> tuple:
    """Join two tiles, or self-join one, and return the linked nodes, roots and link counts."""
    tile_pair, n_nodes = tile_pair.sort_by("node"), len(tile_pair)
    copies, sizes, tile = (
        tile_pair[name].to_numpy() for name in ("copies", "n_shingles", "tile")
    )
    block, low, high = (tile_pair[name][0].as_py() for name in ("block", "low", "high"))
    n_shared, shared = arrays.from_lists(tile_pair["shared"])
    order = np.lexsort((sizes, n_shared))
    left_idx = order[tile[order] == low]
    right_idx = order[tile[order] == high]
    if not len(left_idx) or not len(right_idx):
        return [], [], []

    bitmap = signature_tree.bitmaps(n_nodes, arrays.segment_ids(n_shared), shared)
    build_tree = partial(
        signature_tree.build,
        height=math.ceil(math.log(n_nodes, signature_tree.FAN_OUT)),
    )
    left = build_tree(bitmap[left_idx], sizes[left_idx])
    right = left if low == high else build_tree(bitmap[right_idx], sizes[right_idx])
    a, b = signature_tree.join(left, right, percent)
    a, b = left_idx[a], right_idx[b]

    # Count a link only in the first block containing both nodes, and skip it if they share a root.
    n_blocks, blocks = arrays.from_lists(tile_pair["blocks"])
    is_earlier = blocks < block
    earlier_blocks = signature_tree.bitmaps(
        n_nodes, arrays.segment_ids(n_blocks)[is_earlier], blocks[is_earlier]
    )
    root_ids = tile_pair["root"].to_numpy()
    is_new = (signature_tree.common_bits(earlier_blocks, earlier_blocks, a, b) == 0) & (
        root_ids[a] != root_ids[b]
    )
    a, b = a[is_new], b[is_new]
    n_links = (
        np.bincount(a, copies[b], n_nodes) + np.bincount(b, copies[a], n_nodes)
    ).astype(np.int64)
    linked_idx = np.flatnonzero(n_links)
    roots = components.local_roots(n_nodes, a, b)[linked_idx]
    return (
        tile_pair["node"].take(linked_idx),
        tile_pair["node"].take(roots),
        n_links[linked_idx],
    )


def _find_components(links: DataFrame) -> DataFrame:
    return components.connected_components(links.where("root < node"))


def _expand_to_documents(
    shingle_sets: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Join node results back to documents. Each unmatched document is its own component."""
    node_results = (
        nodes.where("alike")
        .selectExpr("node", "node AS root", "copies - 1 AS n_links")
        .unionByName(links)
        .unionByName(_find_components(links), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("root").alias("root"), F.sum("n_links").alias("n_links"))
        .select("node.digest", "root", "n_links")
    )
    candidates = shingle_sets.where("prefix > 0").join(node_results, "digest", "left")
    return candidates.unionByName(
        shingle_sets.where("prefix = 0"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root.doc_id, doc_id) AS component_id",
        "coalesce(root.serial = serial, true) AS is_first",
    )
