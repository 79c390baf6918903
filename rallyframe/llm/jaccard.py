"""Exact near-duplicate clustering using a Jaccard self-join on count-vector R-trees.

All candidate pairs come from `CountTree` searches over tiles of bounded size, and are verified in
the task that generated them. Spark assigns the tiles so that no edge is missed, while a cluster of
a billion near-duplicates costs about as much as a billion documents:

1. Count shingles across the corpus. Filter out documents with too few shared shingles, and
   deduplicate documents with identical sets into one node.
2. Sort the nodes by a min-hash, twice, and self-join within tiles of adjacent nodes. This connects
   nearly all of every large cluster without comparing most of its pairs.
3. Find the remaining edges with prefix filtering. Only rare shingles that still span several
   components matter, and among the nodes containing them, only those outside the largest component
   act as queries. A node that passes the similarity bound probes its candidate's tile, where the
   full sets are compared.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyframe.llm import ragged
from rallyframe.llm.components import connected_components
from rallyframe.llm.corpus import BLOCK_BYTES, Corpus, stored
from rallyframe.llm.count_tree import NUM_TOKEN_GROUPS, CountTree, is_similar
from rallyframe.llm.shingles import (
    SHINGLE_SETS_SCHEMA,
    describe_sets,
    build_shingle_sets,
)
from rallyframe.operators.joins import lookup_join
from rallyframe.operators.ordering import top_n_per_group
from rallyframe.sources.workspace import scratch_scope

# A set occupies one tile slot, plus one more for every this many shingles.
_SHINGLES_PER_SLOT = 4096


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
    tile_size: int = 128,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``is_first``, which flags one row per component.

    Each document is represented by its set of ``width``-word shingles, with A to Z lowercased; a
    shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``percent`` percent. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    ``is_first`` flags a row with that id. ``block_bytes`` and ``tile_size`` only affect task sizes,
    never the result.

    A null text, or one without words, has no shingles and matches nothing. Each row is treated as a
    document: duplicate rows match like any other copies, and sharing an id is not a match. Null ids
    sort last, so a component's id is null only if all of its ids are null.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("Expected a positive width and a percentage from 1 to 100")
    corpus = Corpus(docs, block_bytes)
    with scratch_scope(docs.sparkSession) as persist_result:
        blocks = corpus.blocks("row", "doc_id")
        shingle_counts = blocks.count_hashes(
            lambda block: build_shingle_sets(block, width)[0]
        )
        describe = partial(describe_sets, width, percent, corpus.buckets)
        shingle_sets = stored(
            blocks.map_with(shingle_counts, describe, SHINGLE_SETS_SCHEMA)
        )
        order = [F.asc_nulls_last("doc_id"), "row"]
        nodes = stored(
            top_n_per_group(
                shingle_sets.filter("digest IS NOT NULL"), ["digest"], order
            )
        )

        placed = _cluster_within_tiles(nodes, percent, tile_size)
        probes = _search_open_groups(nodes, placed, percent, tile_size)
        merged = connected_components(
            _verify_tile_probes(nodes, placed, probes, percent, tile_size)
        )
        results = persist_result(
            _assign_component_ids(
                shingle_sets, nodes, _relabel_components(placed, merged)
            )
        )
    return corpus.restore(corpus.rows.join(results, "row"), *results.columns[1:])


def _cluster_within_tiles(nodes: DataFrame, percent: int, tile_size: int) -> DataFrame:
    """Return each node's ``row``, ``home`` tile and provisional ``component`` from in-tile joins."""

    def join_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = 1 + batch["size"].to_numpy() // _SHINGLES_PER_SLOT
            for tile in (
                batch[chunk] for chunk in ragged.slice_by_size(slots, tile_size)
            ):
                rows = tile["row"].to_numpy()
                all_indices = np.arange(len(tile))
                components = _merge_components(
                    tile, rows, all_indices, all_indices, percent
                )
                assignments = {
                    "home": np.full(len(tile), rows[0]),
                    "component": components,
                }
                yield pa.record_batch(
                    {"row": rows, "side": tile["side"], **assignments}
                )

    order = ["side", "extreme", F.xxhash64("row", "side")]
    min_hashes = F.posexplode("extremes").alias("side", "extreme")
    exploded = nodes.select("row", "size", "shared", "point", min_hashes)
    sorted_nodes = exploded.repartitionByRange(*order).sortWithinPartitions(*order)
    tiled = stored(
        sorted_nodes.mapInArrow(
            join_tiles, "row bigint, side int, home bigint, component bigint"
        )
    )
    edges = tiled.filter("row != component").selectExpr("row AS a", "component AS b")
    return stored(
        _relabel_components(
            tiled.filter("side = 0").drop("side"), connected_components(edges)
        )
    )


def _search_open_groups(
    nodes: DataFrame, placed: DataFrame, percent: int, tile_size: int
) -> DataFrame:
    """Return distinct ``(row, home)`` probes: tiles in which a row may match another component."""
    # Positional filter: two sets overlap by at most their suffix from the first shared shingle on.
    postings = stored(
        nodes.select("row", "size", "n_shared", "prefix").join(placed, "row")
    )
    postings = postings.selectExpr(
        "*", "posexplode(prefix) (place, shingle)"
    ).selectExpr(
        "shingle", "row", "home", "component", "size", "n_shared - place AS rest"
    )
    shingle_stats = stored(_find_cross_component_shingles(postings))
    candidates = lookup_join(postings, shingle_stats, ["shingle"]).filter(
        is_similar(
            F.least("rest", "longest_rest"), F.col("size"), F.col("smallest"), percent
        )
    )
    num_tiles, num_batches = (
        F.ceil(F.col(name) / tile_size) for name in ("holders", "outsiders")
    )
    is_outside_largest = F.col("component") != F.col("largest")
    entry_cells = _cells(
        _hashed_salt(num_tiles, "home"), _all_salts(num_batches), False
    )
    query_cells = _cells(_all_salts(num_tiles), _hashed_salt(num_batches, "row"), True)
    cells = candidates.join(nodes.select("row", "point"), "row").select(
        *("shingle", "row", "home", "component", "size", "rest", "point"),
        is_outside_largest.alias("is_outsider"),
        F.inline(
            F.when(is_outside_largest, F.concat(entry_cells, query_cells)).otherwise(
                entry_cells
            )
        ),
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        (
            rows,
            home_tiles,
            components,
            sizes,
            suffix_lengths,
            outside_largest,
            is_query,
        ) = (
            cell[name].to_numpy()
            for name in (
                "row",
                "home",
                "component",
                "size",
                "rest",
                "is_outsider",
                "is_query",
            )
        )
        a, b = _find_candidate_pairs(
            cell, np.flatnonzero(is_query), np.flatnonzero(~is_query), percent
        )
        mask = (components[a] != components[b]) & (
            ~outside_largest[b] | (rows[a] < rows[b])
        )
        mask &= is_similar(
            np.minimum(suffix_lengths[a], suffix_lengths[b]),
            sizes[a],
            sizes[b],
            percent,
        )
        cell_probes = pa.table({"row": rows[a[mask]], "home": home_tiles[b[mask]]})
        return cell_probes.group_by(["row", "home"], use_threads=False).aggregate([])

    probes = cells.groupBy("shingle", "tile", "batch").applyInArrow(
        search_cell, "row long, home long"
    )
    return stored(probes.distinct())


def _find_cross_component_shingles(postings: DataFrame) -> DataFrame:
    """Return the shingles that occur in several components, each with its largest component.

    Shingles that occur in exactly the same nodes are deduplicated, keeping the one that comes first
    in those nodes' sets.
    """
    by_component = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("count"),
        F.min("size").alias("smallest"),
        F.max("rest").alias("longest_rest"),
        F.expr("bit_xor(xxhash64(row)) AS signature"),
        F.min("row").alias("first"),
    )
    by_shingle = by_component.groupBy("shingle").agg(
        F.sum("count").alias("holders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.min("smallest").alias("smallest"),
        F.max("longest_rest").alias("longest_rest"),
        F.bit_xor("signature").alias("signature"),
        F.min("first").alias("first"),
    )
    dedup_keys = ["first", "signature"]
    deduplicated = top_n_per_group(
        by_shingle.filter("outsiders > 0"), dedup_keys, [F.desc("longest_rest")]
    )
    return deduplicated.drop(*dedup_keys)


def _verify_tile_probes(
    nodes: DataFrame, placed: DataFrame, probes: DataFrame, percent: int, tile_size: int
) -> DataFrame:
    """Verify each probe against its target tile and return edges ``(a, b)`` between components."""
    batch_counts = probes.groupBy("home").agg(
        F.ceil(F.count("*") / tile_size).alias("batches")
    )
    queries = probes.withColumn("is_query", F.lit(True))
    queries_and_entries = queries.unionByName(
        placed.selectExpr("row", "home", "false AS is_query")
    )
    num_batches = F.col("batches")
    batch_salts = F.when(F.col("is_query"), _hashed_salt(num_batches, "row")).otherwise(
        _all_salts(num_batches)
    )
    cells = (
        queries_and_entries.join(batch_counts, "home")
        .join(placed.select("row", "component"), "row")
        .join(nodes.select("row", "size", "shared", "point"), "row")
        .withColumn("batch", F.explode(batch_salts))
    )

    def verify_cell(cell: pa.Table) -> pa.Table:
        before = cell["component"].to_numpy()
        is_query = cell["is_query"].to_numpy()
        after = _merge_components(
            cell, before, np.flatnonzero(is_query), np.flatnonzero(~is_query), percent
        )
        edges = pa.table({"a": before, "b": after}).filter(before != after)
        return edges.group_by(["a", "b"], use_threads=False).aggregate([])

    return stored(
        cells.groupBy("home", "batch").applyInArrow(verify_cell, "a bigint, b bigint")
    )


def _assign_component_ids(
    shingle_sets: DataFrame, nodes: DataFrame, placed: DataFrame
) -> DataFrame:
    """Return the output columns per ``row``. Rows with no matching node are singleton components."""
    members = stored(nodes.select("row", "doc_id", "digest").join(placed, "row"))
    first_member = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    representatives = members.groupBy("component").agg(first_member)
    labelled = lookup_join(
        members.select("digest", "component"), representatives, ["component"]
    )
    rows = shingle_sets.select("row", "doc_id", "size", "digest")
    return lookup_join(rows, labelled, ["digest"], "left").selectExpr(
        "row",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(first.row = row, true) AS is_first",
    )


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``component`` that has been merged into a larger one."""
    joined = lookup_join(
        rows, components.toDF("component", "merged"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _hashed_salt(count: Column, key: str) -> Column:
    return F.array(F.pmod(F.xxhash64(key), count))


def _all_salts(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _cells(tiles: Column, batches: Column, is_query: bool) -> Column:
    """Return the cells to replicate a row to: the cross product of entry tiles and query batches."""

    def make_cell(tile: Column, batch: Column) -> Column:
        return F.struct(
            tile.alias("tile"), batch.alias("batch"), F.lit(is_query).alias("is_query")
        )

    return F.flatten(
        F.transform(tiles, lambda a: F.transform(batches, lambda b: make_cell(a, b)))
    )


def _find_candidate_pairs(
    tile: pa.Table | pa.RecordBatch,
    queries: np.ndarray,
    entries: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, entry) index pairs in a tile that the count tree cannot prune."""
    points = (
        ragged.to_bytes(tile["point"])[0].view(np.int32).reshape(-1, NUM_TOKEN_GROUPS)
    )
    sizes = tile["size"].to_numpy()
    tree = CountTree(points[entries], sizes[entries])
    a, b = tree.search(points[queries], sizes[queries], percent)
    return queries[a], entries[b]


def _merge_components(
    tile: pa.Table | pa.RecordBatch,
    components: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Merge the components of matching queries and entries, skipping pairs already connected."""
    data, offsets = ragged.to_bytes(tile["shared"])
    sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
    sizes = tile["size"].to_pylist()
    a, b = _find_candidate_pairs(tile, queries, entries, percent)
    dedup_mask = (a < b) | ~np.isin(b, queries)
    a = a[dedup_mask]
    b = b[dedup_mask]
    components = components.copy()
    for start, stop in pairwise(ragged.run_offsets(a)):
        query, candidates = a[start], b[start:stop]
        while len(
            candidates := candidates[components[candidates] != components[query]]
        ):
            candidate = candidates[0]
            candidates = candidates[1:]
            combined = np.sort(
                np.concatenate([sets[query], sets[candidate]]), kind="stable"
            )
            overlap = np.count_nonzero(combined[1:] == combined[:-1])
            if is_similar(overlap, sizes[query], sizes[candidate], percent):
                components[components == components[candidate]] = components[query]
    return components
