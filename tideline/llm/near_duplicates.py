"""Near-duplicate clustering with MinHash LSH, Bayesian candidate pruning and exact verification.

No step materializes all pairs of a bucket. Exact duplicates collapse into one node. Each node is then
compared with the most central member of each of its buckets, which connects most clusters in linear time.
That leaves only pairs that share a bucket but are still in different clusters. Buckets crowded by a common
passage are pruned with an exact bound, and texts that share a template are re-banded with the template removed
(:mod:`tideline.llm.crowds`). All other pairs are compared in tiles of bounded size. No bucket is truncated.

Text makes up most of the data, so a Bloom filter keeps texts that no step needs out of all shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm import crowds, sieve
from tideline.llm.batches import clean_text, temp_column_name, with_arrow_columns
from tideline.llm.minhash import SimilarityCriterion
from tideline.operators.components import with_connected_component
from tideline.operators.tables import join_null_safe
from tideline.runtime import checkpoint, with_columns_evaluated_once

BLOCK_NODES = 128

# When sizing blocks, a text counts as one extra node per this many shingles.
_SHINGLES_PER_NODE = 1024
# Above this many blocks, counting a bucket's shingles shuffles less data than tiling it would.
_CROWDED_BUCKET_BLOCKS = 16
# A template inflates many buckets, so stripping it pays off as soon as one of them exceeds a tile.
_TEMPLATE_BLOCKS = 2
_RESIDUALS_PER_NODE = 4
_BAND_BITS = 12
_MAX_LONG = (1 << 63) - 1


def group(
    docs: DataFrame,
    criterion: SimilarityCriterion | None = None,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the connected component, and the document with that id is kept.
    Null, empty or blank texts have no shingles and match nothing. Duplicate rows get identical results.
    Rows that share an id are still evaluated on their own texts. A null id is never the minimum, so it is
    kept only if its cluster has no other id. Other columns are ignored, and empty input gives empty output.
    Each text is processed whole and needs roughly 20 times its size in memory.
    """
    return _assign_groups(docs, criterion or SimilarityCriterion(), block_nodes).drop(
        "digest", "is_first"
    )


def deduplicate(
    docs: DataFrame, criterion: SimilarityCriterion | None = None
) -> DataFrame:
    """Keep the row with the minimum id from each near-duplicate cluster, preserving all columns.

    Duplicate rows are reduced to one, and ties between equal or null ids are broken by a hash of the text.
    Texts without words match nothing, so each id keeps its own. The final filtering step shuffles only
    the rows that might be dropped.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    keep_col = temp_column_name()
    grouped = _assign_groups(docs, criterion or SimilarityCriterion(), BLOCK_NODES)
    decisions = grouped.groupBy(
        "doc_id", "digest", (F.col("kept") & F.col("is_first")).alias(keep_col)
    ).count()
    duplicates = checkpoint(decisions.filter(~F.col(keep_col) | (F.col("count") > 1)))
    maybe_duplicates, unique_docs = sieve.split(docs, duplicates, "doc_id")

    # Spark also drops duplicate rows before the window's shuffle, and the join reuses that partitioning.
    keyed = with_columns_evaluated_once(
        maybe_duplicates, **{key_col: _row_key(_text_digest())}
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    keep_flags = duplicates.select(_row_key(F.col("digest")).alias(key_col), keep_col)
    deduplicated = (
        ranked.filter(F.col(rank_col) == 1)
        .join(keep_flags, key_col, "left")
        .filter(F.coalesce(keep_col, F.lit(True)))
    )
    return unique_docs.union(deduplicated.drop(key_col, rank_col, keep_col))


def _assign_groups(
    docs: DataFrame, criterion: SimilarityCriterion, block_nodes: int
) -> DataFrame:
    """Return the output of ``group`` plus each text's ``digest`` and whether it ``is_first`` in its component."""
    docs = docs.select(
        F.col("doc_id").cast("long"),
        clean_text("text").alias("text"),
        _text_digest().alias("digest"),
    )
    sketched = with_arrow_columns(
        docs, F.col("text"), criterion.sketch, "n_shingles long, signature binary"
    )
    rows = checkpoint(sketched.drop("text"))
    by_digest = rows.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "signature"
    )
    nodes = checkpoint(
        by_digest.agg(F.min("doc_id").alias("doc_id")).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    labelled = _label_candidates(docs, nodes, criterion, block_nodes)
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    representatives = join_null_safe(
        labelled, labelled.groupBy("label").agg(first_doc), ["label"]
    ).select("digest", "first")
    components = nodes.join(representatives, "digest", "left").select(
        "digest",
        F.coalesce("first.doc_id", "doc_id").alias("least_id"),
        (F.col("first.digest") == F.col("digest")).alias("is_first"),
    )
    component_id = F.coalesce("least_id", "doc_id")
    joined = join_null_safe(rows, components, ["digest"], "left").fillna(
        {"is_first": True}
    )
    is_kept = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept,
        "digest",
        "is_first",
    )


def _label_candidates(
    docs: DataFrame, nodes: DataFrame, criterion: SimilarityCriterion, block_nodes: int
) -> DataFrame:
    """Return the ``digest``, minimum ``doc_id`` and cluster ``label`` of each node that shares a bucket."""
    members = checkpoint(_find_shared_buckets(nodes, criterion))
    candidate_ids = members.filter("is_once").select("node")
    prefiltered, _ = sieve.split(nodes, candidate_ids, "node")
    candidates = checkpoint(prefiltered.join(candidate_ids, "node", "left_semi"))
    keys = candidates.select("node", "doc_id", "digest")
    texts = checkpoint(_fetch_node_texts(keys, docs))

    def find_edges(sides: DataFrame) -> DataFrame:
        tiled = _tiles(sides, candidates.select("node", "signature"), block_nodes)
        sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "is_left")
        screened = sorted_tiles.mapInArrow(
            criterion.screen, "tile long, node long, label long, partners array<long>"
        )
        with_texts = (
            screened.join(texts, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
        )
        return with_texts.mapInArrow(criterion.confirm, "a long, b long")

    star_labels = checkpoint(
        with_connected_component(
            keys, "node", find_edges(checkpoint(_build_star_buckets(members))), "star"
        )
    )
    unresolved = checkpoint(
        _find_unresolved_buckets(
            members.join(
                star_labels.select("node", F.col("star").alias("label")), "node"
            )
        )
    )
    pruned = _prune_crowded_buckets(
        unresolved, texts, criterion, _CROWDED_BUCKET_BLOCKS * block_nodes
    )
    remaining = _strip_templates(pruned, texts, criterion, block_nodes)
    return checkpoint(
        with_connected_component(
            star_labels, "star", find_edges(remaining), "label"
        ).select("digest", "doc_id", "label")
    )


def _fetch_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch each ``node``'s ``text`` from the copy with the minimum id, to avoid shuffling the other copies."""
    prefiltered, _ = sieve.split(docs.select("doc_id", "text"), nodes, "doc_id")
    # The aggregation and the join use the same key, so the texts are shuffled only once.
    distinct_texts = (
        with_columns_evaluated_once(prefiltered, key=_row_key(_text_digest()))
        .select("key", "text")
        .dropDuplicates(["key"])
    )
    return distinct_texts.join(
        nodes.select(_row_key(F.col("digest")).alias("key"), "node"), "key"
    ).select("node", "text")


def _find_shared_buckets(nodes: DataFrame, criterion: SimilarityCriterion) -> DataFrame:
    """Return the members of all LSH buckets with at least two nodes.

    A node's ``centrality`` is the total size of its buckets. When texts are variants of one original,
    the original has the highest centrality and is the most likely to match each of them.
    """
    band = F.col("band")
    band_width = criterion.band_hashes
    band_hash = F.xxhash64(
        F.col("signature").substr(band * band_width + 1, F.lit(band_width))
    )
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(criterion.bands - 1)))
    )
    members = banded.select(
        (F.shiftleft(band_hash, _BAND_BITS) + band).alias("bucket"),
        "node",
        "n_shingles",
    )
    shared = join_null_safe(
        members,
        members.groupBy("bucket").count().filter(F.col("count") > 1),
        ["bucket"],
    )
    node_window = Window.partitionBy("node")
    centrality = F.sum("count").over(node_window)
    is_first_bucket = F.col("bucket") == F.min("bucket").over(node_window)
    return shared.select(
        *members.columns,
        centrality.alias("centrality"),
        is_first_bucket.alias("is_once"),
    )


def _build_star_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per centre node, with the centre on the left and the other nodes of its buckets on the right."""
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "n_shingles")).alias("centre")
    )
    with_centres = join_null_safe(members, centres, ["bucket"])
    stars = with_centres.select(
        F.col("centre.node").alias("bucket"), "node", "n_shingles"
    ).distinct()
    return _assign_star_sides(stars.withColumn("label", F.col("node")))


def _assign_star_sides(stars: DataFrame) -> DataFrame:
    is_centre = F.col("node") == F.col("bucket")
    side_columns = {
        "on_left": is_centre,
        "on_right": ~is_centre,
        "order": (~is_centre).cast("long"),
    }
    return stars.withColumns({"band": F.lit(-1), **side_columns})


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple labels.

    All members are on the right side, and those outside the bucket's largest cluster are also on the left.
    """
    largest_clusters = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("n_labels"),
        )
        .filter(F.col("n_labels") > 1)
    )
    label = F.col("label")
    outside_largest = F.col("label") != F.col("largest")
    side_columns = {
        "on_left": outside_largest,
        "on_right": F.lit(True),
        "order": F.when(outside_largest, label).otherwise(_MAX_LONG),
    }
    band = F.col("bucket").bitwiseAND((1 << _BAND_BITS) - 1).cast("int")
    return join_null_safe(members, largest_clusters, ["bucket"]).withColumns(
        {"band": band, **side_columns}
    )


def _prune_crowded_buckets(
    sides: DataFrame,
    texts: DataFrame,
    criterion: SimilarityCriterion,
    max_left_nodes: int,
) -> DataFrame:
    """Drop nodes from crowded buckets if they cannot match any other cluster there.

    A text's overlap with any one text of another cluster is bounded by its overlap with their union. Texts
    that share only a passage fail this bound, which takes linear time while pairwise comparison is quadratic.
    """
    buckets = _find_crowded_buckets(sides, max_left_nodes)
    if buckets.isEmpty():
        return sides
    crowded, uncrowded = (
        sides.join(buckets, "bucket", how) for how in ("left_semi", "left_anti")
    )
    nodes = crowded.select("node", "label", "n_shingles").distinct().join(texts, "node")
    shingle_sets = checkpoint(
        with_arrow_columns(
            nodes, F.col("text"), criterion.shingles, "shingles array<long>"
        ).drop("text")
    )
    node_shingles = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_common")
    )
    overlap_counts = (
        join_null_safe(node_shingles, shingle_flags.filter("is_common"), ["shingle"])
        .groupBy("node", "n_shingles")
        .count()
    )
    candidates = overlap_counts.filter(
        criterion.reached_by(F.col("count"), F.col("n_shingles"))
    )
    return checkpoint(
        uncrowded.unionByName(crowded.join(candidates, "node", "left_semi"))
    )


def _strip_templates(
    sides: DataFrame, texts: DataFrame, criterion: SimilarityCriterion, block_nodes: int
) -> DataFrame:
    """Replace the all-pairs comparison within a crowd (texts sharing a template) with star buckets of its similar pairs.

    In the original buckets each crowd then acts as one cluster, so it is still compared with every node outside it.
    """
    buckets = _find_crowded_buckets(sides, _TEMPLATE_BLOCKS * block_nodes)
    if buckets.isEmpty():
        return sides
    residuals = crowds.compute_residuals(
        sides.filter("on_left").join(buckets, "bucket", "left_semi"), texts, criterion
    )
    if residuals.isEmpty():
        return sides
    pairs = crowds.find_similar_pairs(
        residuals, criterion, _RESIDUALS_PER_NODE * block_nodes
    )
    endpoints = pairs.select(
        F.col("a").alias("bucket"), F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    intra_crowd = _assign_star_sides(
        endpoints.join(residuals.select("node", "label", "n_shingles"), "node")
    )

    members = sides.select("bucket", "node", "n_shingles", F.col("label").alias("star"))
    with_crowd = members.join(residuals.select("node", "crowd"), "node", "left")
    inter_crowd = _find_unresolved_buckets(
        with_crowd.withColumn("label", F.coalesce(-1 - F.col("crowd"), "star"))
    )
    return checkpoint(
        inter_crowd.withColumn("label", F.col("star"))
        .select(*intra_crowd.columns)
        .union(intra_crowd)
    )


def _find_crowded_buckets(sides: DataFrame, max_left_nodes: int) -> DataFrame:
    return checkpoint(
        sides.filter("on_left")
        .groupBy("bucket")
        .count()
        .filter(F.col("count") > max_left_nodes)
    )


def _tiles(sides: DataFrame, signatures: DataFrame, block_nodes: int) -> DataFrame:
    """Split both sides of each bucket into blocks, and assign each (left block, right block) pair to one ``tile``."""
    node_weight = F.least(
        1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_NODE), F.lit(block_nodes)
    )
    n_left, n_right = (
        F.ceil(F.sum(F.when(F.col(side), node_weight)) / block_nodes)
        for side in ("on_left", "on_right")
    )
    block_counts = sides.groupBy("bucket").agg(
        n_left.alias("n_left"), n_right.alias("n_right")
    )
    with_signatures = join_null_safe(sides, block_counts, ["bucket"]).join(
        signatures, "node"
    )

    is_left = F.col("is_left")
    replicated = with_signatures.withColumn(
        "is_left", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    replicated = replicated.filter(
        F.when(is_left, F.col("on_left")).otherwise(F.col("on_right"))
    )
    n_opposite_blocks = F.when(is_left, F.col("n_right")).otherwise(F.col("n_left"))
    replicated = replicated.withColumn(
        "facing", F.explode(F.sequence(F.lit(0).cast("long"), n_opposite_blocks - 1))
    )
    left_block = F.when(is_left, F.pmod(F.xxhash64("node"), F.col("n_left"))).otherwise(
        F.col("facing")
    )
    right_block = F.when(is_left, F.col("facing")).otherwise(
        F.pmod(F.xxhash64("node"), F.col("n_right"))
    )
    tile = F.xxhash64("bucket", left_block, right_block).alias("tile")
    return replicated.select(
        tile, "is_left", "band", "node", "label", "order", "n_shingles", "signature"
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(clean_text("text"), 256), 1, 32))


def _row_key(digest: Column) -> Column:
    return F.concat(
        digest,
        F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")).cast(
            "binary"
        ),
    )
