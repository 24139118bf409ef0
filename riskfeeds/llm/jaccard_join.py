"""Self-join of documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. In a neighbourhood too large for one task, find the documents that are close enough to a consensus shingle set
   to guarantee that they are all linked. They form a *clique*, whose links are counted without comparisons.
3. Bucket documents by MinHash band. Large buckets are split into slices, and each pair of slices forms a *cell*
   of bounded size, unless both contain only members of the bucket's largest clique.
4. Compare each pair's signatures incrementally in the cell of their first shared band, and prune the pair as
   soon as it is unlikely to reach the threshold.
5. Fetch text only for documents in a remaining candidate pair. Each belongs to a bounded block of documents
   from its neighbourhood, and is shuffled once to every *tile* (pair of blocks) in which it has a candidate.
   Each tile computes exact intersection sizes.

No step emits pairs. Every pair belongs to one clique or tile, which reports a link count and a spanning-forest
edge per document. A tight cluster of near duplicates, such as one page with varying timestamps, takes linear work.
A loose cluster requires pairwise comparisons, which are quadratic but distributed across tiles.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.llm import arrays
from riskfeeds.llm.minhash import MinHash
from riskfeeds.llm.tables import (
    Batches,
    join_lookup,
    map_batches,
    materialize_to_parquet,
    select_texts,
    without,
)
from riskfeeds.llm.words import Words, deduplicate_per_text, hash_shingles
from riskfeeds.operators.graph import connected_components
from riskfeeds.operators.joins import lookup_join

_BLOCK_SHINGLES = 400_000
# Cells store only signatures, so they can hold more documents than tiles.
_BLOCKS_PER_SLICE = 4
_COLUMN_BATCH_SIZE = 4096
_CELL_MEMBER_COLUMNS = ["doc_id", "copies", "clique", "block"]


def jaccard_join(
    docs: DataFrame, search: MinHash = MinHash(), width: int = 5, block_size: int = 512
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, class_id, n_links)`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``search.threshold``. Words are split on whitespace with ASCII letters lowercased, and shingles are compared by
    64-bit hash. A text with fewer than ``width`` words is a single shingle, and texts without words are duplicates of
    each other. ``class_id`` is the smallest id in the document's connected component. ``block_size`` limits task
    memory without dropping candidates.
    """
    texts = select_texts(docs)
    schema = "doc_id long, fingerprint binary, n_shingles long, signature binary, buckets array<long>"
    sketches = materialize_to_parquet(
        map_batches(texts, partial(_sketch, search=search, width=width), schema)
    )
    sketches = join_lookup(
        sketches, _copies(sketches), "doc_id", how="left"
    ).withColumns(
        {
            "original": F.coalesce("original", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
    candidates = _find_candidates(sketches.where("doc_id = original"))
    cliques = _find_cliques(
        texts,
        _assign_blocks(candidates, block_size).where("blocks > 1"),
        search.threshold,
        width,
    )
    tile_assignments = _pruned_visits(
        _assign_cells(candidates, cliques, block_size), search
    )
    tiles = (
        join_lookup(texts, tile_assignments, "doc_id")
        .repartition("low", "high")
        .sortWithinPartitions("low", "high", "doc_id")
    )
    verify = partial(_verify_pairs, threshold=search.threshold, width=width)
    verified = materialize_to_parquet(
        map_batches(tiles, verify, "node long, other long, links long")
    )
    return join_lookup(
        sketches, _cluster_duplicates(verified.union(cliques)), "original", how="left"
    ).select(
        "doc_id",
        F.coalesce("class_id", "original").alias("class_id"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: MinHash = MinHash(), width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each cluster found by :func:`jaccard_join`."""
    return without(docs, jaccard_join(docs, search, width).where("doc_id != class_id"))


def _copies(sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, original, copies)`` for documents whose shingle set occurs more than once."""
    fingerprints = sketches.select("doc_id", "fingerprint")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    return materialize_to_parquet(
        lookup_join(fingerprints, groups.where("copies > 1"), "fingerprint").drop(
            "fingerprint"
        )
    )


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return documents that share an LSH bucket, with those buckets (``seats``) and their minimum id (``anchor``).

    Near duplicates usually have the same anchor, so it identifies their neighbourhood.
    """
    banded = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("anchor")
    )
    candidates = (
        lookup_join(banded, bucket_stats.where("members > 1"), "bucket")
        .groupBy("doc_id")
        .agg(
            F.min("anchor").alias("anchor"),
            F.collect_list(F.struct("bucket", "members")).alias("seats"),
        )
    )
    return materialize_to_parquet(
        candidates.join(
            sketches.select("doc_id", "copies", "n_shingles", "signature"), "doc_id"
        )
    )


def _assign_blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each anchor's documents into small blocks, adding the count (``blocks``) and id (``block``)."""
    blocks_needed = F.greatest(
        F.count("*") / block_size, F.sum("n_shingles") / _BLOCK_SHINGLES
    )
    neighbourhoods = candidates.groupBy("anchor").agg(
        F.ceil(blocks_needed).alias("blocks")
    )
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return lookup_join(candidates, neighbourhoods, "anchor").withColumn("block", block)


def _find_cliques(
    texts: DataFrame, skewed_candidates: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return ``(doc_id, clique, links)``: the smallest id in each member's clique and its link count in that clique.

    Each block computes its consensus independently. Blocks of the same tight cluster agree, so their cliques merge.
    """
    blocks = join_lookup(
        texts,
        materialize_to_parquet(skewed_candidates.select("doc_id", "copies", "block")),
        "doc_id",
    )
    certify = partial(_certify_clique_members, threshold=threshold, width=width)
    schema = "doc_id long, copies long, consensus binary"
    certified = materialize_to_parquet(
        map_batches(
            blocks.repartition("block").sortWithinPartitions("block"), certify, schema
        )
    )
    groups = certified.groupBy("consensus").agg(
        F.min("doc_id").alias("clique"), F.sum("copies").alias("size")
    )
    members = lookup_join(certified, groups, "consensus").selectExpr(
        "doc_id", "clique", "size - copies AS links"
    )
    return materialize_to_parquet(members.where("links > 0"))


def _assign_cells(
    candidates: DataFrame, cliques: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each candidate to every cell ``(bucket, low, high)`` that includes its ``slice``.

    A candidate outside any clique is treated as a singleton clique.
    """
    members = join_lookup(candidates, cliques.drop("links"), "doc_id", how="left")
    clique_buckets = members.dropna(subset="clique").select(
        "clique", F.explode("seats.bucket").alias("bucket")
    )
    largest = F.max(
        F.struct(F.col("count").alias("insiders"), F.col("clique").alias("largest"))
    ).alias("top")
    largest_cliques = materialize_to_parquet(
        clique_buckets.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(largest)
    )

    # Give each clique its own blocks, so a few non-members don't cause all its members to be replicated to many tiles.
    anchor = F.expr("if(clique IS NULL, anchor, xxhash64(clique))")
    blocked = _assign_blocks(
        members.withColumns(
            {"anchor": anchor, "clique": F.coalesce("clique", "doc_id")}
        ),
        block_size,
    )
    bucket_members = blocked.select(
        *_CELL_MEMBER_COLUMNS, "signature", F.inline("seats")
    )

    # Slices outside the largest clique come first and pair with every slice. The clique's slices pair only with those.
    clique_size = F.zeroifnull("insiders")
    in_largest_clique = F.col("clique") == F.col("largest")
    n_other_slices, n_clique_slices = (
        F.ceil(n / (_BLOCKS_PER_SLICE * block_size))
        for n in (F.col("members") - clique_size, clique_size)
    )
    doc_hash = F.xxhash64("doc_id")
    return (
        join_lookup(
            bucket_members,
            largest_cliques.select("bucket", "top.*"),
            "bucket",
            how="left",
        )
        .where(n_other_slices > 0)
        .withColumn(
            "slice",
            F.when(
                in_largest_clique, n_other_slices + F.pmod(doc_hash, n_clique_slices)
            ).otherwise(F.pmod(doc_hash, n_other_slices)),
        )
        .withColumn(
            "facing",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest_clique, n_other_slices).otherwise(
                        n_other_slices + n_clique_slices
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least("slice", "facing"), "high": F.greatest("slice", "facing")}
        )
        .select("bucket", "low", "high", "slice", *_CELL_MEMBER_COLUMNS, "signature")
    )


def _pruned_visits(cells: DataFrame, search: MinHash) -> DataFrame:
    """Return each document's tiles ``(low, high)`` after pruning, with its ``copies``, ``clique`` and ``block``."""
    cells = cells.repartition("bucket", "low", "high").sortWithinPartitions(
        "bucket", "low", "high", "block"
    )
    schema = "doc_id long, copies long, clique long, block long, low long, high long"
    return materialize_to_parquet(
        map_batches(cells, partial(_prune_candidates, search=search), schema).distinct()
    )


def _cluster_duplicates(edges: DataFrame) -> DataFrame:
    """Return ``(original, class_id, links)`` for documents linked to a document with a different shingle set."""
    components = materialize_to_parquet(
        connected_components(edges.select("node", "other"))
    )
    cluster_ids = components.groupBy("leader").agg(F.min("node").alias("class_id"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = lookup_join(components, cluster_ids, "leader").join(link_counts, "node")
    return materialize_to_parquet(
        clusters.select(F.col("node").alias("original"), "class_id", "links")
    )


def _build_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, sizes = [], []
    for batch in batches:
        words = Words.of(batch["text"])
        values, offsets = deduplicate_per_text(
            *hash_shingles(words.hashes(), words.offsets, width)
        )
        shingles.append(values)
        sizes.append(np.diff(offsets))
    return np.concatenate(shingles), arrays.lengths_to_offsets(np.concatenate(sizes))


def _sketch(batches: Batches, search: MinHash, width: int) -> Batches:
    for batch in arrays.slice_batches(batches):
        shingles, offsets = _build_shingle_sets([batch], width)
        signatures = search.sketch(shingles, offsets)
        buckets = search.buckets(signatures)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "n_shingles": np.diff(offsets),
                "signature": arrays.matrix_to_binary(signatures),
                "buckets": arrays.to_list_array(
                    buckets.ravel(), np.arange(len(offsets)) * buckets.shape[1]
                ),
            }
        )


def _certify_clique_members(batches: Batches, threshold: float, width: int) -> Batches:
    """Yield the documents close to their block's consensus, the shingles found in more than half of its documents.

    If two sets are missing ``m`` and ``n`` of the ``c`` consensus shingles and have ``a`` and ``b`` extra ones, their
    similarity is at least ``(c - m - n) / (c + a + b)``. This bound meets the threshold if ``(c - 2 m) / (c + 2 a)``
    does for both sets.
    """
    for batch, block_offsets in arrays.rebatch_by_group(batches, "block"):
        for start, end in zip(block_offsets[:-1], block_offsets[1:]):
            block = batch.slice(start, end - start)
            shingles, offsets = _build_shingle_sets(
                arrays.slice_batches([block]), width
            )
            values, inverse, doc_counts = np.unique(
                shingles, return_inverse=True, return_counts=True
            )
            is_majority = 2 * doc_counts > block.num_rows
            consensus = values[is_majority]
            n_shared = np.diff(arrays.lengths_to_offsets(is_majority[inverse])[offsets])
            n_missing = len(consensus) - n_shared
            n_extra = np.diff(offsets) - n_shared
            is_close = (len(consensus) - 2 * n_missing) / np.maximum(
                len(consensus) + 2 * n_extra, 1
            ) >= threshold
            fingerprints = pa.repeat(xxhash.xxh3_128_digest(consensus), block.num_rows)
            yield block.select(["doc_id", "copies"]).append_column(
                "consensus", fingerprints
            ).filter(is_close)


def _prune_candidates(batches: Batches, search: MinHash) -> Batches:
    """For each document in each cell, find the blocks containing a candidate match that passes the Bayesian test."""
    for batch, cell_offsets in arrays.rebatch_by_group(
        batches, "bucket", "low", "high"
    ):
        signatures = arrays.binary_to_matrix(batch["signature"]).view(search.dtype)
        buckets = search.buckets(signatures).T.copy()
        band = (buckets == batch["bucket"].to_numpy()).argmax(axis=0)
        block, slice_id, clique = (
            batch[name].to_numpy() for name in ("block", "slice", "clique")
        )
        is_single_slice = batch["low"].to_numpy() == batch["high"].to_numpy()
        cell = arrays.offsets_to_segment_ids(cell_offsets)
        cell_end = cell_offsets[cell + 1]

        # Group rows by (cell, block). Each row has one match flag per group in its cell.
        group_offsets = arrays.find_run_offsets(cell, block)
        group = arrays.offsets_to_segment_ids(group_offsets)
        first_group = group[cell_offsets[cell]]
        flag_offsets = arrays.lengths_to_offsets(group[cell_end - 1] - first_group + 1)
        base = flag_offsets[:-1] - first_group
        has_match = np.zeros(flag_offsets[-1], bool)

        active = np.arange(batch.num_rows)
        for distance in range(1, np.diff(cell_offsets).max()):
            active = active[active + distance < cell_end[active]]
            left, right = active, active + distance
            already_matched = (
                has_match[base[left] + group[right]]
                & has_match[base[right] + group[left]]
            )
            needs_check = ~already_matched & (
                is_single_slice[left] | (slice_id[left] != slice_id[right])
            )
            needs_check &= clique[left] != clique[right]
            left, right = search.survivors(
                signatures,
                *_filter_first_collisions(
                    buckets, band, left[needs_check], right[needs_check]
                ),
            )
            has_match[base[left] + group[right]] = has_match[
                base[right] + group[left]
            ] = True

        match_indices = np.flatnonzero(has_match)
        row = np.searchsorted(flag_offsets, match_indices, "right") - 1
        own_block = block[row]
        other_block = block[group_offsets[match_indices - base[row]]]
        tile_members = batch.select(_CELL_MEMBER_COLUMNS).take(row)
        yield tile_members.append_column(
            "low", np.minimum(own_block, other_block)
        ).append_column("high", np.maximum(own_block, other_block))


def _filter_first_collisions(
    buckets: np.ndarray, band: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs that do not collide in any band before their current ``band``."""
    for band_index, band_buckets in enumerate(buckets[: band[left].max(initial=0)]):
        is_first = (band_buckets[left] != band_buckets[right]) | (
            band[left] <= band_index
        )
        left, right = left[is_first], right[is_first]
        if not len(left):
            break
    return left, right


def _verify_pairs(batches: Batches, threshold: float, width: int) -> Batches:
    """Compute exact similarities per tile and yield each linked document's link count and component root in it."""
    for batch, tile_offsets in arrays.rebatch_by_group(batches, "low", "high"):
        shingles, offsets = _build_shingle_sets(arrays.slice_batches([batch]), width)
        ids, copies, clique, block = (
            batch[name].to_numpy() for name in _CELL_MEMBER_COLUMNS
        )
        is_single_block = batch["low"].to_numpy() == batch["high"].to_numpy()
        link_counts = np.zeros_like(ids)
        roots = np.zeros_like(ids)
        for start, end in zip(tile_offsets[:-1], tile_offsets[1:]):
            sizes = np.diff(offsets[start : end + 1])
            intersections = _compute_intersection_sizes(
                shingles[offsets[start] : offsets[end]], sizes
            )
            side = (ids if is_single_block[start] else block)[start:end]
            adjacency = (side[:, None] != side) & (
                intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)
                >= threshold
            )
            adjacency &= clique[start:end, None] != clique[start:end]
            link_counts[start:end] = adjacency @ copies[start:end]
            roots[start:end] = ids[start + _find_component_roots(adjacency)]
        yield pa.record_batch(
            {"node": ids, "other": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Shingles that occur in only one set are skipped, so only off-diagonal entries are meaningful.
    """
    order = np.argsort(shingles, kind="stable")
    doc_counts = np.diff(arrays.find_run_offsets(shingles[order]))
    doc_index = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_counts > 1, doc_counts)
    ]
    column_offsets = arrays.lengths_to_offsets(doc_counts[doc_counts > 1])
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(column_offsets) - 1, _COLUMN_BATCH_SIZE):
        bounds = column_offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(sizes), len(bounds) - 1), np.float32)
        incidence[
            doc_index[bounds[0] : bounds[-1]], arrays.offsets_to_segment_ids(bounds)
        ] = 1
        intersections += incidence @ incidence.T
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
