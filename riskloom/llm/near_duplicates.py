"""Near-duplicate document clustering using circulant MinHash with exact verification.

No step compares all pairs in an LSH bucket, collects a bucket in one task or caps its size:

1. Documents with identical shingle sets are deduplicated into a single *node*.
2. Each node in a bucket is compared with the bucket's *hub*, the member with the most bucket
   collisions. This takes one comparison per member and connects duplicate groups of any size.
3. If a bucket's non-hub members still span multiple components, the edges between those
   components are found exactly using prefix filtering (Xiao et al., WWW 2008).

Every edge is verified against both full shingle sets, with shingles stored as 64-bit hashes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from riskloom.llm.arrays import to_list_array
from riskloom.llm.batches import Columns, chunk_batches, map_arrow_partitions
from riskloom.llm.documents import TEXT_KEYS, select_keyed_texts, row_struct, join_texts
from riskloom.llm.minhash import CirculantMinHash, compute_shingle_sets
from riskloom.operators.components import find_connected_components
from riskloom.operators.skew import join_lookup
from riskloom.workspace import ScratchDir, checkpoint

DEFAULT_MINHASH = CirculantMinHash()


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity_pct: int = 75,
    minhash: CirculantMinHash = DEFAULT_MINHASH,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate cluster, returning one row per input row.

    Two documents match if their shingle sets have a Jaccard similarity of at least
    ``similarity_pct``. With the default bands, the false negative rate at 75% similarity is below
    one in a million. The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the
    minimum id in the connected component), ``kept`` (whether the row has that id) and
    ``text_key``. Other input columns are ignored.

    Rows with no words, a null text or a null id never match and are always kept. Rows that share
    an id are each evaluated on their own text, so duplicate rows get the same result. Empty input
    produces empty output.
    """
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(_compute_sketches(docs, shingle_words, minhash))
        nodes = scratch.store(_deduplicate_sketches(sketches))
        members = scratch.store(_find_shared_bucket_members(nodes, scratch))
        candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
        sets = scratch.store(_compute_node_shingles(candidates, docs, shingle_words))

        star_edges = scratch.store(_build_star_edges(members))
        pairs = star_edges.filter(
            _meets_jaccard_threshold(least("size", "other_size"), similarity_pct)
        )
        components = _find_connected_components(
            _confirmed(pairs, sets, similarity_pct), scratch
        )

        unresolved = scratch.store(
            _find_unresolved_nodes(_with_component(star_edges, components))
        )
        if not unresolved.isEmpty():
            prefixes = _build_prefix_index(
                sets.join(unresolved, "node"), similarity_pct, scratch
            )
            pairs = _find_cross_component_pairs(prefixes, similarity_pct)
            edges = scratch.store(_confirmed(pairs, sets, similarity_pct))
            if not edges.isEmpty():
                components = _find_connected_components(
                    edges.union(components), scratch
                )
        return checkpoint(_assign_clusters(sketches, nodes, components))


def drop_near_duplicates(docs: DataFrame, **parameters) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all its columns.

    Rows with the same id and text are deduplicated. See :func:`cluster_near_duplicates` for details.
    """
    duplicate_keys = (
        cluster_near_duplicates(docs, **parameters)
        .filter("NOT kept")
        .select(*TEXT_KEYS)
    )
    rows = select_keyed_texts(docs, row_struct()).dropDuplicates(TEXT_KEYS)
    return rows.join(duplicate_keys.distinct(), TEXT_KEYS, "left_anti").select("row.*")


def _compute_sketches(
    docs: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    """Compute each row's LSH buckets and shingle set digest (null if the row cannot match)."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            shingles, offsets = compute_shingle_sets(chunk["text"], shingle_words)
            buckets = minhash.buckets(shingles, offsets)
            yield {
                **{key: chunk[key] for key in TEXT_KEYS},
                "size": np.diff(offsets),
                "digest": list(
                    map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                ),
                "buckets": to_list_array(
                    buckets.ravel(), np.arange(len(offsets)) * minhash.bands
                ),
            }

    schema = "doc_id long, text_key long, size long, digest binary, buckets array<long>"
    is_matchable = (col("size") > 0) & col("doc_id").isNotNull()
    return map_arrow_partitions(
        select_keyed_texts(docs), sketch_batches, schema
    ).withColumns(
        {
            "digest": when(is_matchable, col("digest")),
            "node": monotonically_increasing_id(),
        }
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the sketch with the minimum id for each distinct shingle set."""
    first_sketch = F.min(struct(*TEXT_KEYS, "node", "size", "buckets")).alias("first")
    by_digest = sketches.filter("digest IS NOT NULL").groupBy("digest")
    return by_digest.agg(first_sketch).select("digest", "first.*")


def _find_shared_bucket_members(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return members.join(scratch.store(shared_buckets), "bucket")


def _compute_node_shingles(
    nodes: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            shingles, offsets = compute_shingle_sets(chunk["text"], shingle_words)
            yield {
                "node": chunk["node"],
                "shingles": to_list_array(shingles.view(np.int64), offsets),
            }

    texts = join_texts(nodes.select(*TEXT_KEYS, "node"), docs).select("node", "text")
    return map_arrow_partitions(
        texts, shingle_batches, "node long, shingles array<long>"
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each non-hub member of a bucket with the bucket's hub, returned as ``other``.

    The hub is the member with the largest sum of bucket sizes. This selects the original among a
    group of edited copies, because it falls in the largest bucket of every band.
    """
    hub_scores = members.groupBy("node").agg(F.sum("n_members").alias("company"))
    hubs = (
        members.join(hub_scores, "node")
        .groupBy("bucket")
        .agg(F.max(struct("company", "node", "size")).alias("hub"))
        .selectExpr("bucket", "hub.node AS other", "hub.size AS other_size")
    )
    return join_lookup(members.drop("n_members"), hubs, ["bucket"]).filter(
        "node != other"
    )


def _meets_jaccard_threshold(overlap: Column, similarity_pct: int) -> Column:
    """Check whether sets of ``size`` and ``other_size`` meet the threshold at this ``overlap``."""
    return 100 * overlap >= similarity_pct * (col("size") + col("other_size") - overlap)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    sets = sets.select(
        "node", "shingles", F.size("shingles").cast("long").alias("size")
    )
    joined = join_lookup(pairs.select("node", "other").distinct(), sets, ["node"])
    joined = join_lookup(
        joined, sets.toDF("other", "other_shingles", "other_size"), ["other"]
    )
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("long")
    is_match = exists(
        array(overlap),
        lambda n_shared: _meets_jaccard_threshold(n_shared, similarity_pct),
    )
    return joined.filter(is_match).select("node", "other")


def _find_connected_components(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the minimum node), as ``other``."""
    edges = pairs.selectExpr(
        "least(node, other) AS low", "greatest(node, other) AS high"
    )
    return find_connected_components(scratch.store(edges)).selectExpr(
        "high AS node", "low AS other"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("other", "component"), "node", "left"
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_mixed")


def _find_unresolved_nodes(star_edges: DataFrame) -> DataFrame:
    """Find non-hub nodes that share a bucket with a non-hub node from another component."""
    mixed_buckets = (
        star_edges.groupBy("bucket").agg(_has_multiple_components()).filter("is_mixed")
    )
    unresolved = join_lookup(star_edges, mixed_buckets, ["bucket"], "left_semi")
    return unresolved.select("node", "component").distinct()


def _build_prefix_index(
    sets: DataFrame, similarity_pct: int, scratch: ScratchDir
) -> DataFrame:
    """Index each set's prefix: the shingles that could be the rarest one shared with a match.

    Only shingles that occur in multiple components are considered. ``n_left`` is an upper bound on
    the overlap of two sets that share no rarer shingle. Frequent shingles come last in rarity
    order, so common passages are excluded from most prefixes.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("node", "component", size, "shingles").select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    counts = postings.groupBy("shingle").agg(
        count("*").alias("n_sets"), _has_multiple_components()
    )
    shared_shingles = scratch.store(counts.filter("is_mixed").drop("is_mixed"))
    frequency_window = Window.partitionBy("node").orderBy(desc("n_sets"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("long")
    ranked = (
        postings.join(shared_shingles, "shingle")
        .withColumn("n_left", max_overlap)
        .drop("n_sets")
    )
    return scratch.store(
        ranked.filter(100 * col("n_left") >= similarity_pct * col("size"))
    )


def _find_cross_component_pairs(prefixes: DataFrame, similarity_pct: int) -> DataFrame:
    """Return the candidate pairs that pass the prefix filter, with the smaller set as ``other``.

    Nodes are first joined to per-component bounds, so no pairs are generated within a component.
    """
    smaller_sets = (
        prefixes.withColumn("other_size", col("size"))
        .filter(_meets_jaccard_threshold(col("n_left"), similarity_pct))
        .selectExpr(
            "shingle",
            "component AS target",
            "node AS other",
            "other_size",
            "n_left AS other_left",
        )
    )
    component_bounds = smaller_sets.groupBy("shingle", "target").agg(
        F.min("other_size").alias("other_size"), F.max("other_left").alias("other_left")
    )
    is_candidate = _meets_jaccard_threshold(
        least("n_left", "other_left"), similarity_pct
    )
    component_candidates = (
        join_lookup(prefixes, component_bounds, ["shingle"])
        .filter((col("component") != col("target")) & is_candidate)
        .drop("other_size", "other_left")
    )
    pairs = join_lookup(component_candidates, smaller_sets, ["shingle", "target"])
    return pairs.filter(is_candidate & (col("other_size") <= col("size")))


def _assign_clusters(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    labelled = _with_component(nodes.select("node", "digest", "doc_id"), components)
    min_doc_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    digest_clusters = join_lookup(labelled, min_doc_ids, ["component"]).select(
        "digest", "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(digest_clusters, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_key",
    )
