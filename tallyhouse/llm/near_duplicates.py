"""Near-duplicate document clustering, using a self-join on the Jaccard similarity of word n-grams.

1. Identical texts are deduplicated into one node, so even a heavily duplicated text is compared only once.
2. Nodes that share a MinHash LSH band are candidates. Large buckets are split into tiles.
3. Within a tile, Bayesian pruning drops the candidates that are unlikely to reach the threshold.
4. The remaining pairs are verified exactly. Each node is assigned a bounded-size home block with its closest
   candidates, and a pair is verified in one of its two home blocks. A text is thus shuffled per block, not per pair.
5. Blocks emit counts and spanning links rather than all pairs, and connected components merge those into classes.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bayes_pruning import (
    HASH_BYTES,
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    STAR_EDGE_SCHEMA,
    BLOCK_ASSIGNMENT_SCHEMA,
    SimilarityConfig,
    contract_links,
    prune_candidates,
    sketch,
    verify_block,
)
from tallyhouse.llm.corpus import (
    add_columns_with_arrow,
    read_documents,
    sanitize_text,
    stored_steps,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import coalesce_by_input_size, materialize

# A text uses one block slot per this many shingles, which bounds both the pair count and the bytes in a block.
_SHINGLES_PER_SLOT = 512
_TILE_ROWS_PER_GROUP = 20_000
_LINKS_PER_GROUP = 500_000


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using five-word shingles and a similarity threshold of 0.8."""
    return compute_similarity_classes(read_documents(spark, data_dir)).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep one document per similarity class, with all its columns. Identical rows are also deduplicated."""
    canonical_keys = (
        compute_similarity_classes(docs, similarity)
        .filter("keep")
        .select(F.struct("doc_id", "digest").alias("key"))
    )
    keyed_docs = docs.select(
        F.struct("doc_id", _text_digest()).alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def compute_similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig | None = None, block_size: int = 512
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links`, `class_size`, `keep` and the text `digest` for every row.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates. A class is a
    connected component of the links, identified by its smallest `doc_id` (nulls last), and that document is marked
    `keep`. A text shorter than one shingle counts as a single shingle. A text that is null or has no words matches
    nothing and forms a singleton class. Other columns are ignored. Each task compares about `block_size` by
    `block_size` texts at a time.
    """
    similarity = similarity or SimilarityConfig()
    texts = docs.select("doc_id", _text_digest(), sanitize_text().alias("text"))
    with stored_steps(docs.sparkSession, "jaccard-join") as scratch:
        sketched = add_columns_with_arrow(
            texts, partial(sketch, similarity=similarity), SKETCH_SCHEMA, F.col("text")
        )
        sketches = scratch.keep(sketched.drop("text"))
        distinct_sketches = coalesce_by_input_size(_deduplicate_sketches(sketches))
        nodes = scratch.keep(
            distinct_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        members = scratch.keep(
            coalesce_by_input_size(_get_lsh_bucket_members(nodes, similarity))
        )
        assigned_nodes = scratch.keep(
            coalesce_by_input_size(_assign_home_blocks(nodes, members, block_size))
        )
        block_assignments = scratch.keep(
            coalesce_by_input_size(
                _prune_and_assign_blocks(
                    members, assigned_nodes, similarity, block_size
                )
            )
        )
        blocks = _build_verification_blocks(
            block_assignments, texts, block_size
        ).groupBy("block", "turn")
        links = scratch.keep(
            coalesce_by_input_size(
                blocks.applyInArrow(
                    lambda block: verify_block(block, similarity), LINK_SCHEMA
                )
            )
        )
        components = connected_components(_contract_links_by_group(links), scratch)

        classes = skew_aware_join(
            sketches.select("doc_id", "digest"),
            _summarize_classes(nodes, links, components),
            ["digest"],
        )
        is_singleton = F.col("first").isNull()
        canonical = F.col("first")
        result = classes.select(
            "doc_id",
            F.when(is_singleton, F.col("doc_id"))
            .otherwise(canonical["doc_id"])
            .alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            (is_singleton | (canonical == _dedup_sort_key())).alias("keep"),
            "digest",
        )
        return materialize(coalesce_by_input_size(result), "similarity-classes")


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")


def _partition_index(n_partitions: Column) -> Column:
    """Hash a text's digest to one of `n_partitions` partitions."""
    return F.pmod(F.xxhash64("digest"), n_partitions)


def _group_count(df: DataFrame, weight: Column, weight_per_group: int) -> Column:
    """Return the number of groups needed for about `weight_per_group` each, with at least one group per core."""
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    return F.lit(
        max(
            math.ceil(total_weight / weight_per_group),
            df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "signature", n_slots)
        .agg(F.count("*").alias("n_copies"), F.min("doc_id").alias("doc_id"))
    )


def _get_lsh_bucket_members(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node`, `band`, `bucket` and `bucket_size` for the members of LSH buckets with more than one node."""
    band_bytes = similarity.band_width * HASH_BYTES
    buckets = nodes.select(
        "node",
        "signature",
        F.explode(F.lit(list(range(similarity.n_bands)))).alias("band"),
    ).select(
        "node",
        "band",
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
    )
    bucket_sizes = (
        buckets.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter(F.col("bucket_size") > 1)
    )
    return skew_aware_join(buckets, bucket_sizes, ["bucket"], "inner")


def _assign_home_blocks(
    nodes: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Assign each node that has candidates a `home` block within its largest bucket.

    Blocks in larger buckets get higher ids and each pair is verified in the higher of its two home blocks, so nodes
    from small buckets are shuffled to the large ones rather than the reverse.
    """
    largest_buckets = members.groupBy("node").agg(
        F.max(F.struct("bucket_size", "bucket")).alias("largest")
    )
    bucketed_nodes = nodes.join(largest_buckets.select("node", "largest.*"), "node")
    block_counts = bucketed_nodes.groupBy("bucket").agg(
        F.ceil(F.sum("places") / block_size).alias("n_blocks")
    )
    block_hash = F.shiftrightunsigned(
        F.xxhash64("bucket", _partition_index(F.col("n_blocks"))), 8
    )
    home_block = F.shiftleft(F.floor(F.log2("bucket_size")), 56) + block_hash
    return skew_aware_join(bucketed_nodes, block_counts, ["bucket"], "inner").select(
        *nodes.columns, home_block.alias("home")
    )


def _prune_and_assign_blocks(
    members: DataFrame,
    assigned_nodes: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Prune candidate pairs and return one row per node and `block` in which that node has a pair to verify."""
    n_slices = F.ceil(F.col("bucket_size") / block_size)
    n_groups = _group_count(members, n_slices, _TILE_ROWS_PER_GROUP)
    own_slice = _partition_index(n_slices)
    other_slice = F.col("other")
    tiles = (
        members.join(assigned_nodes, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select(
            F.xxhash64(
                "bucket",
                F.least(own_slice, other_slice),
                F.greatest(own_slice, other_slice),
            ).alias("tile"),
            (own_slice != other_slice).alias("is_crossed"),
            (own_slice > other_slice).alias("side"),
            "band",
            "node",
            "home",
            "signature",
        )
    )
    block_assignments = tiles.groupBy(F.pmod("tile", n_groups)).applyInArrow(
        lambda group: prune_candidates(group, similarity), BLOCK_ASSIGNMENT_SCHEMA
    )
    return block_assignments.distinct().join(assigned_nodes.drop("signature"), "node")


def _build_verification_blocks(
    block_assignments: DataFrame, texts: DataFrame, block_size: int
) -> DataFrame:
    """Return the texts to compare in each `block`.

    Nodes from other home blocks are split into bounded-size batches (`turn`). Resident nodes, whose home is this
    block, are replicated to every batch.
    """
    is_resident = F.col("home") == F.col("block")
    n_batches = F.col("turns")
    nonresident_slots = F.sum(F.when(~is_resident, F.col("places")))
    batch_counts = block_assignments.groupBy("block").agg(
        F.coalesce(F.ceil(nonresident_slots / block_size), F.lit(1)).alias("turns")
    )
    batch_ids = F.when(is_resident, F.sequence(F.lit(0), n_batches - 1)).otherwise(
        F.array(_partition_index(n_batches))
    )
    join_key = F.struct("doc_id", "digest").alias("key")
    batch_assignments = skew_aware_join(
        block_assignments, batch_counts, ["block"], "inner"
    ).select(
        join_key,
        "node",
        "n_copies",
        "block",
        is_resident.alias("is_resident"),
        F.explode(batch_ids).alias("turn"),
    )
    return batch_assignments.join(
        texts.select(join_key, "text").dropDuplicates(["key"]), "key"
    ).drop("key")


def _contract_links_by_group(links: DataFrame) -> DataFrame:
    """Merge blocks that share nodes within bounded-size node groups, which avoids most global iterations."""
    group_id = F.pmod(
        F.xxhash64("node"), _group_count(links, F.lit(1), _LINKS_PER_GROUP)
    )
    return coalesce_by_input_size(
        links.select("node", "root")
        .groupBy(group_id)
        .applyInArrow(lambda group: contract_links(group), STAR_EDGE_SCHEMA)
    )


def _summarize_classes(
    nodes: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    """Return `n_links`, `class_size` and the canonical document (`first`) per `digest` with duplicates or links."""
    linked_nodes = (
        nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("to_others")),
            "node",
            "left",
        )
        .withColumn(
            "n_links", F.col("n_copies") - 1 + F.coalesce("to_others", F.lit(0))
        )
        .filter(F.col("n_links") > 0)
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    canonical = F.min(_dedup_sort_key()).alias("first")
    classes = linked_nodes.groupBy("component").agg(
        F.sum("n_copies").alias("class_size"), canonical
    )
    return skew_aware_join(linked_nodes, classes, ["component"], "inner").select(
        "digest", "n_links", "class_size", "first"
    )
