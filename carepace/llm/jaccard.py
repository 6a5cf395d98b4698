"""Exact Jaccard similarity self-join of documents on word shingles, using dual traversal of signature trees.

In a single tree over the whole corpus, the bitmaps would saturate a few levels above the leaves and prune nothing.
Spark therefore first groups the shingle sets into neighbourhoods, such that any two similar sets share at least one,
and trees are built within each neighbourhood:

1. Deduplicate identical sets, keeping the document with the smallest id as the representative.
2. Prefilter sets that have too many shingles occurring in no other set to reach the threshold. Counting only the
   shingles in a fixed hash range, across all documents, eliminates most sets at a fraction of the cost.
3. Apply prefix filtering: with shingles sorted by ascending frequency, the first shingle that two similar sets share
   lies in a short prefix of both. A set is assigned to one neighbourhood per prefix shingle, keyed by the smallest id
   of a set containing that shingle. For near-duplicates, these keys coincide.

Large neighbourhoods are split into blocks, and each task traverses the tree of one block or the trees of two. Shingles
are compared by 64-bit hashes and sets by 128-bit digests. There are no other approximations, and nothing is capped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepace.llm.components import connected_components
from carepace.llm.corpus import (
    DOC_KEY,
    join_materialized,
    select_keyed_texts,
    store,
    with_annotations,
)
from carepace.llm.signature_tree import Node, Traversal, build_bitmaps, build_tree
from carepace.llm.tasks import map_groups, map_texts
from carepace.llm.words import TokenizedTexts, prefix_sum
from carepace.operators.relational import latest_by
from carepace.operators.skew import salted_lookup_join
from carepace.session import releasing_steps

# Target number of sets per block. Blocks hold fewer sets if their total shingle count would exceed BLOCK_SHINGLES.
BLOCK_SETS = 256
BLOCK_SHINGLES = 500_000

# Fraction of the hash range sampled in step 2, as a multiple of the maximum fraction of unshared shingles in a set.
PREFILTER_MARGIN = 1.4

# Exploded shingle rows carry only ``set_id``, a small integer that compresses well.
_SETS_SCHEMA = "doc_id long, version long, set_id long, size long, digest binary, shingles array<long>"
_TASK_KEY = ["hood", "block", "other_block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in words (``shingle_words``) and minimum Jaccard similarity (``percent``) for a match.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than ``shingle_words`` is a
    single shingle. Null, empty and blank texts have no shingles and never match, not even each other.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    Adds ``n_shingles``, the shingle set size, and ``component_id``, the smallest document id in the component (the
    row's own id if it has no matches). Rows with the same id are treated as one document, which can match through any
    of their texts. A row with a null id never matches and has a null component.

    Each block is first traversed together with its neighbourhood's hub, the most typical set. Only pairs involving a
    set still disconnected from the hub are then compared across blocks, so large near-duplicate clusters take linear
    time.
    """
    with releasing_steps(docs.sparkSession):
        doc_representatives, sets, members = _prepare_candidates(docs, similarity)
        edges = store(
            _run_comparison_tasks(
                _single_block_tasks(members), sets, similarity, spanning=True
            )
        )
        duplicate_edges = doc_representatives.select(
            F.col("doc_id").alias("left"), F.col("representative").alias("right")
        )
        components = connected_components(edges.unionByName(duplicate_edges))

        multi_block_members = store(
            _with_component_labels(members.where(F.col("blocks") > 1), components)
        )
        if not multi_block_members.where(~F.col("settled")).isEmpty():
            edges = store(
                _run_comparison_tasks(
                    _block_pair_tasks(multi_block_members),
                    sets,
                    similarity,
                    spanning=True,
                )
            )
            if not edges.isEmpty():
                components = connected_components(
                    edges.unionByName(components.toDF("left", "right"))
                )
        doc_annotations = store(
            salted_lookup_join(doc_representatives, components, ["doc_id"]).select(
                *DOC_KEY, "size", "component_id"
            ),
            keep=True,
        )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        return {
            "n_shingles": annotation["size"],
            "component_id": F.coalesce(annotation["component_id"], F.col("doc_id")),
        }

    return with_annotations(docs, doc_annotations, build_output_columns)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their representatives.

    The first DataFrame has the representatives ``left`` and ``right``, smaller id first, with their ``intersection``
    and ``union`` sizes. The second maps each ``doc_id`` to its ``representative``. Exact duplicates are not expanded
    into pairs, but near-duplicates are, so the output can be far larger than that of ``group_near_duplicates``.
    """
    with releasing_steps(docs.sparkSession):
        doc_representatives, sets, members = _prepare_candidates(docs, similarity)
        labelled_members = members.withColumns(
            {"label": F.col("doc_id"), "settled": F.lit(False)}
        )
        pairs = _run_comparison_tasks(
            _block_pair_tasks(labelled_members), sets, similarity, spanning=False
        )
        return store(pairs.distinct(), keep=True), store(
            doc_representatives.select("doc_id", "representative"), keep=True
        )


def _prepare_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's set size and representative, the candidate sets, and their neighbourhood assignments."""
    texts = select_keyed_texts(docs)
    shingle_batch = partial(_shingle_sets, width=similarity.shingle_words)
    with releasing_steps(docs.sparkSession):
        sample_fraction = min(1.0, PREFILTER_MARGIN * (100 - similarity.percent) / 100)
        texts_with_ids = texts.withColumn("set_id", F.monotonically_increasing_id())
        sketches = store(
            map_texts(
                texts_with_ids,
                partial(shingle_batch, share=sample_fraction),
                _SETS_SCHEMA,
            )
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
        eligible_sets = sketches.where(is_eligible).drop("shingles")
        distinct_sets = store(
            latest_by(
                eligible_sets,
                ["digest"],
                [F.col(name) for name in (*DOC_KEY, "set_id")],
            )
        )

        joined = salted_lookup_join(
            sketches,
            distinct_sets.select("digest", F.col("doc_id").alias("first")),
            ["digest"],
        )
        representative = (
            F.when(is_eligible, F.col("first"))
            .otherwise(F.col("doc_id"))
            .alias("representative")
        )
        doc_representatives = store(
            joined.select(*DOC_KEY, "size", representative).distinct(), keep=True
        )
        distinct_sketches = join_materialized(
            sketches, distinct_sets.select("set_id"), ["set_id"], "left_semi"
        )
        candidate_keys = store(
            _prefilter_sets(distinct_sets, distinct_sketches, similarity), keep=True
        )

    candidate_texts = join_materialized(texts, candidate_keys, DOC_KEY).dropDuplicates(
        DOC_KEY
    )
    sets = store(
        map_texts(
            candidate_texts, partial(shingle_batch, share=1.0), _SETS_SCHEMA
        ).drop("digest")
    )
    with releasing_steps(docs.sparkSession):
        return (
            doc_representatives,
            sets,
            store(
                _with_blocks(
                    store(_assign_neighbourhoods(sets, similarity)), similarity
                ),
                keep=True,
            ),
        )


def _shingle_sets(batch: pa.RecordBatch, width: int, share: float) -> dict:
    """Compute each text's set size and digest, and its shingles in the lowest ``share`` of the hash range."""
    word_hashes = TokenizedTexts.of(pc.ascii_lower(batch["text"])).hashes()
    sets = [_sorted_unique(shingles) for shingles in word_hashes.ngrams(width).rows()]
    is_short = (word_hashes.lengths > 0) & (word_hashes.lengths < width)
    short_text_hashes = word_hashes.where(
        np.repeat(is_short, word_hashes.lengths)
    ).hashes()
    for row in np.flatnonzero(is_short):
        sets[row] = short_text_hashes[row : row + 1]

    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    sampled_sets = [
        shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
    ]
    offsets = prefix_sum(np.array([len(shingles) for shingles in sampled_sets]))
    return {name: batch[name] for name in (*DOC_KEY, "set_id")} | {
        "size": [len(shingles) for shingles in sets],
        "digest": [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ],
        "shingles": pa.ListArray.from_arrays(
            offsets, np.concatenate(sampled_sets).view(np.int64)
        ),
    }


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _prefilter_sets(
    distinct_sets: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the sets that can still reach the threshold after excluding shingles known to occur in no other set."""
    by_shingle = sketches.select(
        "set_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    singleton_shingles = by_shingle.agg(
        F.count("*").alias("n"), F.min("set_id").alias("set_id")
    ).where("n = 1")
    sets_with_counts = distinct_sets.join(
        singleton_shingles.groupBy("set_id").count(), "set_id", "left"
    )
    max_overlap = F.col("size") - F.zeroifnull("count")
    return sets_with_counts.where(
        similarity.allows(max_overlap, F.col("size"), max_overlap)
    ).select(*DOC_KEY, "set_id")


def _assign_neighbourhoods(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per set and neighbourhood (``hood``), with ``typical`` and ``reach`` columns.

    ``typical`` is the mean frequency of the set's shingles, counting unshared ones as zero. Shingles are ordered by
    frequency, then by the smallest id of a set containing them. ``reach`` is the length of the set's suffix starting at
    its first shingle in the neighbourhood: an upper bound on the overlap of any pair whose first common shingle maps to
    that neighbourhood.
    """
    shingles = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("hood")
    )
    shared_shingles = salted_lookup_join(
        shingles, store(frequencies.where(F.col("holders") > 1)), ["shingle"], "inner"
    )
    shingle_groups = (
        shared_shingles.groupBy("set_id", "holders", "hood")
        .count()
        .join(sets.drop("shingles"), "set_id")
    )

    set_window = Window.partitionBy("set_id")
    ranked = shingle_groups.withColumns(
        {
            "reach": F.sum("count").over(
                set_window.orderBy(F.desc("holders"), F.desc("hood"))
            ),
            "typical": F.sum(F.col("count") * F.col("holders")).over(set_window)
            / F.col("size"),
        }
    )
    prefixes = ranked.where(
        similarity.allows(F.col("reach"), F.col("size"), F.col("reach"))
    )
    by_membership = prefixes.groupBy("set_id", "doc_id", "size", "hood")
    return by_membership.agg(
        F.max("reach").alias("reach"), F.max("typical").alias("typical")
    )


def _block_count() -> Column:
    required_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
    )
    return F.least(required_blocks, F.count("*")).alias("blocks")


def _block_id() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col("blocks"))


def _with_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each neighbourhood's block count and ``hub`` (its most typical set), and prune members that cannot match.

    The smaller set of a matching pair must have enough ``reach`` to match a set of its own size, and every member
    needs enough to match the smallest such set. This prunes large groups of texts that share a template but fall below
    the similarity threshold.
    """
    size, max_overlap = F.col("size"), F.col("reach")
    neighbourhood_stats = members.groupBy("hood").agg(
        F.count("*").alias("n"),
        _block_count(),
        F.min(F.when(similarity.allows(max_overlap, size, size), size)).alias(
            "smallest"
        ),
        F.max(F.struct("typical", "doc_id"))["doc_id"].alias("hub"),
    )
    members_with_stats = salted_lookup_join(
        members, store(neighbourhood_stats.where(F.col("n") > 1)), ["hood"], "inner"
    )
    candidates = members_with_stats.where(
        similarity.allows(max_overlap, size, F.col("smallest"))
    )
    return candidates.select(
        "set_id", "doc_id", "size", "reach", "hood", "blocks", "hub"
    )


def _single_block_tasks(members: DataFrame) -> DataFrame:
    """Create one task per block, replicating the hub to every block of its neighbourhood."""
    all_block_ids = F.sequence(F.lit(0), F.col("blocks") - 1)
    block_ids = F.when(F.col("doc_id") == F.col("hub"), all_block_ids).otherwise(
        F.array(_block_id())
    )
    assignments = members.withColumn("block", F.explode(block_ids))
    return assignments.withColumns(
        {
            "other_block": F.col("block"),
            "side": F.col("block"),
            "label": F.col("doc_id"),
        }
    )


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label each member with its component, and flag it as ``settled`` if it is in the same component as its hub."""
    hub_components = components.toDF("hub", "hub_component")
    labelled = salted_lookup_join(
        salted_lookup_join(members, hub_components, ["hub"]),
        components,
        ["doc_id"],
        skewed_like=members,
    )
    label = F.coalesce("component_id", "doc_id")
    return labelled.withColumns(
        {"label": label, "settled": label == F.coalesce("hub_component", "hub")}
    )


def _block_pair_tasks(members: DataFrame) -> DataFrame:
    """Create one task per block pair in a neighbourhood, unless both are ``settled`` (marked by negative block ids)."""
    block_counts = store(members.groupBy("hood", "settled").agg(_block_count()))
    members_with_counts = salted_lookup_join(
        members.drop("blocks"), block_counts, ["hood", "settled"], "inner"
    )
    assignments = members_with_counts.withColumn(
        "side", F.when(F.col("settled"), -1 - _block_id()).otherwise(_block_id())
    )

    block_ranges = block_counts.groupBy("hood").agg(
        F.max(F.when(~F.col("settled"), F.col("blocks") - 1)).alias("last"),
        F.min(F.when(F.col("settled"), -F.col("blocks")).otherwise(0)).alias("first"),
    )
    unsettled_blocks = block_ranges.withColumn(
        "block", F.explode(F.sequence(F.lit(0), "last"))
    ).repartition("hood", "block")
    tasks = unsettled_blocks.select(
        "hood", "block", F.explode(F.sequence("first", "block")).alias("other_block")
    )
    task_sides = tasks.withColumn(
        "side", F.explode(F.array_distinct(F.array("block", "other_block")))
    )
    return assignments.join(task_sides, ["hood", "side"])


def _run_comparison_tasks(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Join the shingle sets to their task assignments (``seats``) and compare them within each task.

    With ``spanning``, return only enough edges to connect similar sets, rather than every pair.
    """
    task_inputs = join_materialized(
        sets.drop(*DOC_KEY),
        store(seats.select(*_TASK_KEY, "set_id", "side", "label", "reach")),
        ["set_id"],
    )
    schema = "left long, right long" + (
        "" if spanning else ", intersection long, union long"
    )
    return map_groups(
        task_inputs,
        _TASK_KEY,
        [],
        partial(_compare_sets, percent=similarity.percent, spanning=spanning),
        schema,
    )


def _compare_sets(seats: Iterator, percent: int, spanning: bool) -> list[tuple]:
    members = list(seats)
    leaves_by_side: dict[int, list[Node]] = {
        members[0].block: [],
        members[0].other_block: [],
    }
    for member, bitmap in zip(
        members, build_bitmaps([member.shingles for member in members])
    ):
        leaves_by_side[member.side].append(
            Node(bitmap, member.size, member.size, member.reach, member.label)
        )
    if not all(leaves_by_side.values()):
        return []
    trees = [build_tree(leaves) for leaves in leaves_by_side.values()]
    traversal = Traversal(percent, spanning)
    pairs = list(
        traversal.between(*trees) if len(trees) == 2 else traversal.within(*trees)
    )
    return traversal.stars() if spanning else pairs
