"""Exact substring deduplication: remove long passages found in earlier documents, using sharded suffix automata.

Documents are streamed through a reference shard's automaton to compute matching statistics, and the maximal spans of
long matches are removed. Streaming every document through every shard would be quadratic, so the text is partitioned
such that each passage needs only one shard:

1. The anchor (minimizer) of a window of words is its minimum n-gram hash, so identical windows have the same anchor.
2. An anchor shared by several documents is assigned to a shard by its first occurrence. Passages with that anchor
   form the shard's reference text and are streamed through it. All other text is left unchanged.
3. Passages with a very common anchor are routed again, using whole windows as anchors. Only the first occurrence of
   each window is then indexed, which keeps every shard small no matter how many documents share a passage.

The automata of the busiest shards are broadcast, up to a size limit, so their passages are matched without a shuffle.
Each remaining shard's work is split into blocks, and its reference text is replicated to each block's task, which
builds the automaton locally. Hashes are used only for routing: every removed word is an exact match.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.llm.automaton import SuffixAutomaton
from carepace.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    store,
    with_annotations,
    with_derived_columns,
)
from carepace.llm.tasks import map_groups, map_texts, valid_utf8_text
from carepace.llm.words import RaggedArray, TokenizedTexts
from carepace.operators.skew import salted_lookup_join
from carepace.session import releasing_steps

# Anchors that first occur in the same document chunk of this many words are assigned to the same shard.
SHARD_WORDS = 1_024

# An anchor is very common if it occurs in more runs than this. A run has at most ``RUN_WINDOWS`` windows.
COMMON_ANCHOR_RUNS = 32
RUN_WINDOWS = 256

# Maximum total reference words across all broadcast automata. Each word takes about 400 bytes in a Python worker.
BROADCAST_WORDS = 100_000

# Shards with at least 1 / BUSIEST_SHARDS of the total work are broadcast or split into blocks, so at most
# BUSIEST_SHARDS shards qualify.
BUSIEST_SHARDS = 20_000
BLOCK_WORDS = 200_000

_UNROUTED = 0
_PASSAGE_KEY = [*DOC_KEY, "offset"]
_RUNS_SCHEMA = "doc_id long, version long, offset int, anchor long, start int, end int"
_PASSAGES_SCHEMA = "doc_id long, version long, offset int, n_words int, text string, shard long, indexed boolean, streamed boolean"
_SPANS_SCHEMA = "doc_id long, version long, start int, end int"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and matches are computed on the original input. Each
    matched word is removed from ``text`` with its trailing whitespace. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (maximal spans of zero-based word positions, with exclusive ends).

    Null or empty text has no words and is unchanged. Duplicates within a document, or between rows with the same id,
    are kept. Rows with a null id cannot be ordered, so they are neither deduplicated nor used as reference text.
    """
    texts = (
        select_keyed_texts(docs)
        .where(F.col("doc_id").isNotNull())
        .withColumn("offset", F.lit(0))
    )
    with releasing_steps(docs.sparkSession):
        passages = _route_passages(texts, max(1, 2 * min_words // 5), min_words)
        is_routed = F.col("shard") != _UNROUTED
        rerouted = _route_passages(
            passages.where(~is_routed).select(texts.columns), min_words, min_words
        )
        spans = _find_matching_spans(
            passages.where(is_routed).unionByName(rerouted), min_words
        )
        doc_spans = store(
            spans.groupBy(*DOC_KEY).agg(
                F.collect_set(F.array("start", "end")).alias("spans")
            ),
            keep=True,
        )

    annotated = with_annotations(
        docs, doc_spans, lambda annotation: {"removed_spans": annotation["spans"]}
    )
    result_type = "struct<text: string, n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>>"
    removal_result = F.arrow_udf(_remove_spans_batch, result_type)(
        valid_utf8_text(), "removed_spans"
    )
    return with_derived_columns(annotated, removal_result, _result_columns)


def _route_passages(texts: DataFrame, anchor_words: int, min_words: int) -> DataFrame:
    """Return the passages with anchors shared across documents, with their shard and ``indexed``/``streamed`` flags."""
    with releasing_steps(texts.sparkSession):
        runs = store(
            map_texts(
                texts,
                partial(_anchor_runs, anchor_words=anchor_words, min_words=min_words),
                _RUNS_SCHEMA,
            )
        )
        position = F.col("offset") + F.col("start")
        anchors = runs.groupBy("anchor").agg(
            F.count("*").alias("runs"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            F.min_by(position, "doc_id").alias("place"),
        )
        shared_runs = salted_lookup_join(
            runs,
            store(anchors.where(F.col("first") < F.col("last"))),
            ["anchor"],
            "inner",
        )

        shard = F.xxhash64("first", F.floor(F.col("place") / SHARD_WORDS)).bitwiseOR(1)
        if anchor_words < min_words:
            shard = F.when(F.col("runs") <= COMMON_ANCHOR_RUNS, shard).otherwise(
                _UNROUTED
            )
            indexed = F.col("doc_id") < F.col("last")
        else:
            indexed = (F.col("doc_id") == F.col("first")) & (position == F.col("place"))
        streamed = F.col("doc_id") > F.col("first")
        span = F.struct(
            shard.alias("shard"),
            "start",
            "end",
            indexed.alias("indexed"),
            streamed.alias("streamed"),
        )
        grouped_spans = (
            shared_runs.select(*_PASSAGE_KEY, span.alias("mark"))
            .repartition(*_PASSAGE_KEY)
            .groupBy(*_PASSAGE_KEY)
        )
        annotated = texts.join(
            grouped_spans.agg(F.collect_set("mark").alias("marks")), _PASSAGE_KEY
        )
        return store(
            map_texts(annotated, _extract_passages, _PASSAGES_SCHEMA), keep=True
        )


def _anchor_runs(batch: pa.RecordBatch, anchor_words: int, min_words: int) -> dict:
    """Return each run of consecutive windows with the same anchor, and the word span it covers."""
    anchors = (
        TokenizedTexts.of(batch["text"])
        .hashes()
        .ngrams(anchor_words)
        .minima(min_words - anchor_words + 1)
    )
    is_run_start = (anchors.positions % RUN_WINDOWS == 0) | (
        anchors.values != np.roll(anchors.values, 1)
    )
    return {
        name: batch[name].take(anchors.owners[is_run_start]) for name in _PASSAGE_KEY
    } | {
        "anchor": anchors.values[is_run_start].view(np.int64),
        "start": anchors.positions[is_run_start],
        "end": anchors.positions[np.roll(is_run_start, -1)] + min_words,
    }


def _extract_passages(batch: pa.RecordBatch) -> dict:
    """Merge overlapping spans per text and shard, and extract the words they cover."""
    spans = pa.RecordBatch.from_struct_array(batch["marks"].flatten())
    row_indices = np.repeat(np.arange(len(batch)), batch["marks"].value_lengths())
    sort_keys = [(name, "ascending") for name in ("row", "shard", "start")]
    spans = spans.append_column("row", pa.array(row_indices)).sort_by(sort_keys)
    shard, start, end, indexed, streamed, row = (
        column.to_numpy(zero_copy_only=False) for column in spans.columns
    )

    extends_previous = (
        (row[1:] == row[:-1]) & (shard[1:] == shard[:-1]) & (start[1:] <= end[:-1])
    )
    group_starts = np.flatnonzero(np.append(True, ~extends_previous))
    row, start, end = (
        row[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )

    words = TokenizedTexts.of(batch["text"])
    word_indices = RaggedArray.ranges(words.codes.starts[row] + start, end - start)
    passage_words = pa.ListArray.from_arrays(
        word_indices.starts,
        words.vocabulary.take(words.codes.values[word_indices.values]),
    )
    return {name: batch[name].take(row) for name in DOC_KEY} | {
        "offset": batch["offset"].to_numpy()[row] + start,
        "n_words": end - start,
        "text": pc.binary_join(passage_words, pa.scalar(" ", words.vocabulary.type)),
        "shard": shard[group_starts],
        "indexed": np.logical_or.reduceat(indexed, group_starts),
        "streamed": np.logical_or.reduceat(streamed, group_starts),
    }


def _find_matching_spans(passages: DataFrame, min_words: int) -> DataFrame:
    def count_words(role: str) -> Column:
        return F.sum(F.when(F.col(role), F.col("n_words")).otherwise(0))

    spark = passages.sparkSession
    loads = store(
        passages.groupBy("shard").agg(
            count_words("indexed").alias("size"), count_words("streamed").alias("work")
        )
    )
    hot_shards = loads.where(
        F.col("work") >= loads.agg(F.sum("work") / BUSIEST_SHARDS).scalar()
    )
    top_loads = hot_shards.orderBy(F.desc("work"), "shard").take(BUSIEST_SHARDS)
    shard_plans = pa.table(
        {
            "shard": pa.array([load.shard for load in top_loads], pa.int64()),
            "total": pa.array(accumulate(load.size for load in top_loads), pa.int64()),
            "blocks": pa.array(
                [1 + load.work // BLOCK_WORDS for load in top_loads], pa.int64()
            ),
        }
    )
    planned = passages.join(
        F.broadcast(spark.createDataFrame(shard_plans)), "shard", "left"
    ).fillna({"blocks": 1})
    can_broadcast = F.coalesce(F.col("total") <= BROADCAST_WORDS, F.lit(False))
    return _match_by_broadcast(planned.where(can_broadcast), min_words).unionByName(
        _match_by_shuffle(planned.where(~can_broadcast), min_words)
    )


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    indexed = passages.where("indexed").select("shard", "doc_id", "text")
    serialized = map_groups(
        indexed, ["shard"], ["doc_id"], _build_automaton, "shard long, tables binary"
    ).collect()
    automata = passages.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(tables) for shard, tables in serialized}
    )
    streamed = passages.where("streamed").select("shard", *_PASSAGE_KEY, "text")
    return map_texts(
        streamed,
        partial(_match_batch, automata=automata, min_words=min_words),
        _SPANS_SCHEMA,
    )


def _build_automaton(passages: Iterator) -> Iterator[tuple]:
    automaton = SuffixAutomaton()
    for passage in passages:
        automaton.add(passage.text.split(" "), passage.doc_id)
    yield passage.shard, pickle.dumps(vars(automaton))


def _match_batch(batch: pa.RecordBatch, automata: Broadcast, min_words: int) -> dict:
    spans = [
        (doc_id, version, offset + start, offset + end)
        for shard, doc_id, version, offset, text in zip(*batch.to_pydict().values())
        for start, end in SuffixAutomaton(**automata.value[shard]).maximal_spans(
            text.split(" "), doc_id, min_words
        )
    ]
    return dict(
        zip([*DOC_KEY, "start", "end"], np.array(spans, np.int64).reshape(-1, 4).T)
    )


def _match_by_shuffle(passages: DataFrame, min_words: int) -> DataFrame:
    def assign_blocks(role: str, block: Column) -> DataFrame:
        return passages.where(role).select(
            "shard",
            block.alias("block"),
            F.lit(role).alias("part"),
            *_PASSAGE_KEY,
            "text",
        )

    replicated = assign_blocks(
        "indexed", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    salted = assign_blocks(
        "streamed", F.pmod(F.xxhash64(*_PASSAGE_KEY), F.col("blocks"))
    )
    match_func = partial(_match_block, min_words=min_words)
    return map_groups(
        replicated.unionByName(salted),
        ["shard", "block"],
        ["part", "doc_id"],
        match_func,
        _SPANS_SCHEMA,
    )


def _match_block(passages: Iterator, min_words: int) -> Iterator[tuple]:
    automaton = SuffixAutomaton()
    for passage in passages:
        words = passage.text.split(" ")
        if passage.part == "indexed":
            automaton.add(words, passage.doc_id)
        else:
            for start, end in automaton.maximal_spans(words, passage.doc_id, min_words):
                yield passage.doc_id, passage.version, passage.offset + start, passage.offset + end


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    result_type = pa.struct(
        {
            "text": texts.type,
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "spans": span_type,
        }
    )
    return pa.array(
        [
            _remove_spans(text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(texts, spans)
        ],
        result_type,
    )


def _remove_spans(text: str, spans: list[list[int]] | None) -> tuple:
    """Return the text with ``spans`` removed (None if there are none), total and removed word counts, and merged spans."""
    if not spans:
        return None, len(text.encode().split()), 0, []
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    words = re.findall(r"\s*\S+\s*", text, re.ASCII)
    gaps = zip(
        [0, *(end for _, end in merged)], [*(start for start, _ in merged), len(words)]
    )
    remaining_words = [word for start, end in gaps for word in words[start:end]]
    return (
        "".join(remaining_words),
        len(words),
        len(words) - len(remaining_words),
        merged,
    )


def _result_columns(cut: Column) -> dict[str, Column]:
    return {
        "text": F.coalesce(cut["text"], F.col("text")),
        "removed_spans": cut["spans"],
        "n_words": cut["n_words"],
        "n_removed": cut["n_removed"],
    }
