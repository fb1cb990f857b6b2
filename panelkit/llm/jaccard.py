"""An exact Jaccard similarity self-join on the word shingles of documents, using count-vector R-trees.

Identical texts are deduplicated first. The distinct texts are assigned to blocks by their prefix tokens (prefix
filtering), so that every matching pair shares a block. Each block's count vectors are indexed in bounded-size R-trees
and probed by the block's members. Candidate pairs that pass the overlap bound are verified on their full shingle sets.

A dense block, such as one with thousands of near-duplicates, can be connected without enumerating all of its pairs. It
is first probed by a single pivot member, and then only by the members still outside the pivot's component. Those
members are grouped into boxes for routing; see ``box_routing``.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import find, probe_groups, steps, text_bytes
from panelkit.llm.box_routing import route_box_pairs, get_unresolved_entries
from panelkit.llm.components import find_component_roots
from panelkit.llm.count_tree import CountVectorRTree
from panelkit.llm.frames import nest_columns, unnest_columns, staging, text_digest
from panelkit.llm.shingles import ShingleConfig, sketch_shingle_sets
from panelkit.operators.joins import look_up
from panelkit.runtime import materialize, create_small_df

_DENSE_BLOCK_THRESHOLD = 16
# Number of members in a dense block that are compared against each replica of its pivot.
_SETS_PER_PIVOT = 64
_SHINGLES_PER_BATCH = 1_000_000
_LINK_SCHEMA = "node long, other long, jaccard double"


def jaccard_groups(
    docs: DataFrame, config: ShingleConfig = ShingleConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the minimum ID in the document's connected component, or null if the component has no IDs.
    ``digest`` is the hash of the text, and ``is_first`` flags the ID and text that represent each component.

    Null or blank texts never match. Each row is matched on its own text, even if its ID is duplicated or null. Other
    columns are ignored, and empty input produces empty output. Texts of any length are processed in full, using
    several times their size in memory.
    """
    with staging(docs.sparkSession) as stage:
        self_join = _SimilaritySelfJoin(docs, config, stage)
        sets = _with_roots(
            self_join.sets.select("node", "digest", "first_id", "size"),
            self_join.roots(),
        )
        sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
        sets = stage(
            sets.select("node", "digest", "size", "root", sort_key.alias("seniority"))
        )
        with_leader = look_up(
            sets,
            sets.groupBy("root").agg(F.min("seniority").alias("leader")),
            "root",
            spread_by="node",
        )
        groups = look_up(
            self_join.members,
            with_leader.select("digest", "size", "leader"),
            "digest",
            spread_by="doc_id",
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size = 0, doc_id, leader.first_id) AS component_id",
            "digest",
            "size = 0 OR (doc_id <=> leader.first_id AND digest = leader.digest) AS is_first",
        )
        return materialize(groups)


def jaccard_links(
    docs: DataFrame, config: ShingleConfig = ShingleConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts (``digest``, ``other_digest``, ``jaccard``) and each ``doc_id``'s digest.

    The number of pairs is quadratic in the size of a near-duplicate cluster; ``jaccard_groups`` avoids that cost.
    """
    with staging(docs.sparkSession) as stage:
        self_join = _SimilaritySelfJoin(docs, config, stage)
        links = self_join.links_across_roots(
            self_join.entries.withColumn("root", F.col("node"))
        )
        digests = self_join.sets.select("node", "digest")
        digest_links = links.join(digests, "node").join(
            digests.toDF("other", "other_digest"), "other"
        )
        return materialize(
            digest_links.select("digest", "other_digest", "jaccard")
        ), materialize(self_join.members)


def drop_near_duplicates(
    docs: DataFrame, config: ShingleConfig = ShingleConfig()
) -> DataFrame:
    """Keep the document with the minimum ID in each ``jaccard_groups`` component, preserving all columns.

    Null and blank texts are all kept. Rows with the same ID and text are deduplicated to one row.
    """
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "digest").alias(
        "key"
    )
    canonical_keys = jaccard_groups(docs, config).where("is_first").select(join_key)
    keyed_docs = docs.select(
        "doc_id", text_digest().alias("digest"), nest_columns(docs)
    ).select(join_key, "row")
    return unnest_columns(
        keyed_docs.dropDuplicates(["key"]).join(
            canonical_keys.hint("shuffle_hash"), "key", "semi"
        )
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


class _SimilaritySelfJoin:
    """Holds the staged tables for one similarity self-join. Each distinct text is a graph ``node``."""

    def __init__(
        self,
        docs: DataFrame,
        config: ShingleConfig,
        stage: Callable[[DataFrame], DataFrame],
    ):
        self._shingling, self._stage = config, stage
        texts = docs.select(
            text_digest().alias("digest"),
            F.col("doc_id").cast("long"),
            text_bytes().alias("text"),
        )
        sketch_aggs = [
            F.first(name).alias(name)
            for name in ("size", "point", "prefix", "rare", "family")
        ]
        distinct_sets = (
            sketch_shingle_sets(texts, config)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), *sketch_aggs)
        )
        self.members = stage(texts.select("doc_id", "digest"))
        self.sets = stage(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        self.entries = stage(
            self._blocks().join(
                self.sets.select("node", "digest", "size", "point"), "node"
            )
        )
        candidate_nodes = (
            self.entries.select("digest", "node")
            .dropDuplicates(["digest"])
            .hint("shuffle_hash")
        )
        self._texts = stage(
            texts.drop("doc_id")
            .dropDuplicates(["digest"])
            .join(candidate_nodes, "digest")
            .drop("digest")
        )

    def _blocks(self) -> DataFrame:
        """Return one row per ``block`` and ``node``, with the ``position`` of the block's token in the node's prefix.

        A pair only needs to be found at its first common token, so the tokens remaining from that position bound its
        overlap (positional filtering). Each dense block has a ``pivot``, which determines the block's ``family`` and
        probes it, split across several ``trees`` if necessary.
        """
        threshold_sql = self._shingling.suffices_sql
        postings = self.sets.select(
            "node",
            "size",
            "rare",
            "family",
            F.posexplode("prefix").alias("position", "block"),
        )
        # Only frequent tokens can be hot keys, so they bypass the window to avoid skew.
        rare_postings = postings.where("position < rare").drop("rare")
        rare_postings = self._stage(
            rare_postings.withColumn(
                "n", F.count("*").over(Window.partitionBy("block"))
            ).where("n > 1")
        )

        max_overlap = "least(a.size - a.position, b.size - b.position)"
        is_candidate = (
            f"a.node != b.node AND {threshold_sql(max_overlap, 'a.size + b.size')}"
        )
        small_blocks = rare_postings.where(
            F.col("n") <= _DENSE_BLOCK_THRESHOLD
        ).groupBy("block")
        small_blocks = small_blocks.agg(
            F.collect_list(F.struct("node", "size", "position")).alias("all")
        )
        # Deduplicate blocks: near-duplicates share most of their prefixes and produce the same small block many times.
        small_blocks = small_blocks.selectExpr(
            f"sort_array(filter(all, a -> exists(all, b -> {is_candidate})).node) AS all"
        ).distinct()
        small_blocks = small_blocks.selectExpr(
            "xxhash64(all) AS block",
            "explode(all) AS node",
            "0 AS position",
            "1L AS trees",
        )

        dense_blocks = (
            rare_postings.where(F.col("n") > _DENSE_BLOCK_THRESHOLD)
            .drop("n")
            .union(postings.where("position >= rare").drop("rare"))
        )
        dense_blocks = self._stage(dense_blocks)
        block_stats = dense_blocks.groupBy("block").agg(
            # The member with the fewest rarer tokens before the shared token is the most likely to match the others.
            F.min(F.struct("position", "node"))["node"].alias("pivot"),
            F.min(F.struct("position", "node", "family"))["family"].alias("family"),
            F.ceil(F.count("*") / _SETS_PER_PIVOT).alias("trees"),
            # The smaller set of any matching pair must also pass the overlap bound against a set of its own size.
            F.expr(
                f"any({threshold_sql('size - position', '2 * size')}) AS has_smaller"
            ),
        )
        dense_blocks = look_up(
            dense_blocks.drop("size", "family"), block_stats, "block", spread_by="node"
        ).where("has_smaller")
        small_blocks = small_blocks.withColumn("family", F.col("block"))
        return small_blocks.unionByName(
            dense_blocks.drop("has_smaller"), allowMissingColumns=True
        )

    def roots(self) -> DataFrame:
        """Map each non-root ``node`` to the ``root`` of its connected component."""
        roots = find_component_roots(self._first_links().select("node", "other"))
        dense_entries = self.entries.where("pivot IS NOT NULL").select(
            "block", "family", "node", "size", "position"
        )
        extra_links = self.links_across_roots(
            self._stage(_with_roots(dense_entries, roots))
        ).select("node", "other")
        return (
            find_component_roots(roots.union(extra_links))
            if extra_links.count()
            else roots
        )

    def _first_links(self) -> DataFrame:
        """Find all matching pairs within small blocks, plus the matches for each dense block's pivot."""
        entries = self.entries.selectExpr(
            "*", "node AS root", "size - position AS reach"
        )
        members = entries.withColumn("tree", F.pmod(F.xxhash64("node"), "trees"))
        probes = entries.where("pivot IS NULL OR pivot = node").selectExpr(
            "*", "explode(sequence(0L, trees - 1)) tree"
        )
        return self._links(
            *(
                side.withColumn("key", F.xxhash64("block", "tree"))
                for side in (members, probes)
            )
        )

    def links_across_roots(self, entries: DataFrame) -> DataFrame:
        """Find all matching pairs that share a block but have different ``root`` values."""
        if (
            unresolved := get_unresolved_entries(
                entries.drop("digest", "point"), self._stage
            )
        ) is None:
            return create_small_df(entries.sparkSession, [], _LINK_SCHEMA)
        return self._links(
            *route_box_pairs(
                unresolved,
                self.sets.select("node", "point"),
                self._shingling,
                self._stage,
            )
        )

    def _links(self, members: DataFrame, probes: DataFrame) -> DataFrame:
        candidates = self._stage(
            _find_candidate_pairs(members, probes, self._shingling).distinct()
        )
        # Stage the result so that a downstream Python UDF does not need a second Python worker in the same task.
        return self._stage(_verify_pairs(candidates, self._texts, self._shingling))


def _find_candidate_pairs(
    members: DataFrame, probes: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Return the pairs (``node``, ``other``, combined ``size``) that the R-tree for each ``key`` cannot prune."""
    threshold = config.ratio

    def to_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
        points = config.unpack_points(batch["point"])
        return [
            points,
            *(batch[name].to_numpy() for name in ("reach", "node", "root", "size")),
        ]

    def build_index(member_batch: pa.RecordBatch) -> tuple:
        points, max_overlaps, *metadata = to_arrays(member_batch)
        return CountVectorRTree(points, max_overlaps), *metadata

    def search_index(
        index: tuple, probe_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        (tree, nodes, roots, sizes), (
            points,
            max_overlaps,
            probe_nodes,
            probe_roots,
            probe_sizes,
        ) = index, to_arrays(probe_batch)
        for probe_idx, member_idx in tree.search(points, max_overlaps, threshold):
            if (roots_differ := probe_roots[probe_idx] != roots[member_idx]).any():
                probe_idx = probe_idx[roots_differ]
                member_idx = member_idx[roots_differ]
                low, high = np.sort([probe_nodes[probe_idx], nodes[member_idx]], axis=0)
                yield pa.record_batch(
                    {
                        "node": high,
                        "other": low,
                        "size": probe_sizes[probe_idx] + sizes[member_idx],
                    }
                )

    columns = ["key", "node", "root", "size", "reach", "point"]
    schema = "node long, other long, size long"
    return probe_groups(
        members.select(columns),
        probes.select(columns),
        build_index,
        search_index,
        schema,
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Return the pairs whose exact ``jaccard`` meets the threshold. A text is sent once to each batch that needs it."""
    threshold = config.ratio

    def verify_batch(batch: pa.Table, batch_texts: pa.Table) -> pa.Table:
        texts, shingles_by_node = batch_texts["text"].combine_chunks(), {}
        for rows in steps(texts):
            tokens, text_indices = config.hashed_sets(texts[rows])
            shingles_by_node |= zip(
                batch_texts["node"][rows].to_pylist(),
                np.split(tokens, np.flatnonzero(np.diff(text_indices)) + 1),
            )
        batch = batch.select(["node", "other"])
        set_pairs = (
            map(shingles_by_node.get, pair)
            for pair in zip(batch["node"].to_pylist(), batch["other"].to_pylist())
        )
        overlap, size_sum = np.array(
            [
                (len(find(left, right)[0]), len(left) + len(right))
                for left, right in set_pairs
            ]
        ).T
        scored_pairs = batch.append_column(
            "jaccard", pa.array(overlap / (size_sum - overlap))
        )
        return scored_pairs.filter(
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    num_batches = max(
        1, math.ceil((pairs.agg(F.sum("size")).first()[0] or 0) / _SHINGLES_PER_BATCH)
    )
    pairs = pairs.select(
        F.pmod(F.xxhash64("node", "other"), F.lit(num_batches)).alias("lot"),
        "node",
        "other",
    )
    batch_nodes = pairs.selectExpr(
        "lot AS wanted_in", "explode(array(node, other)) AS node"
    ).distinct()
    return (
        pairs.groupBy("lot")
        .cogroup(batch_nodes.join(texts, "node").groupBy("wanted_in"))
        .applyInArrow(verify_batch, _LINK_SCHEMA)
    )
