"""Finding benchmark text in a corpus by a prefix-filtered containment join. Uses built-in functions only.

Each window of a benchmark item is a set of shingles with offsets. A document contains the window only if it holds all
of them, so with the shingles in order of rarity, the necessary prefix is the single rarest. Only that one is joined
to the documents' shingles. Its offset fixes where the window would have to start, its length rules out starts too
near an end of the text, and the remaining places are compared word for word.

The benchmark side is broadcast in blocks of a measured size. Each block costs two scans of the corpus, one to count
and one to match, and neither shuffles a document's words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    lower_ascii,
    store,
    text_or_empty,
    with_annotations,
    drop_annotated,
)
from carepace.operators.skew import salted_lookup_join
from carepace.session import releasing_steps

# Every ASCII character that is no letter or digit ends a word.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# The windows that are broadcast at once: their text, plus an allowance for the hash table entries of each.
BLOCK_BYTES = 64 * 1024 * 1024
_ENTRY_BYTES = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Mark the words of each document that lie in an occurrence of a window of a ``benchmark`` item.

    ``benchmark`` has an ``item_id`` and a ``text``. A window is any ``window_words`` consecutive words of an item, or
    the whole of a shorter one. Punctuation and the case of A to Z are ignored. ``shingle_words`` affects only speed.

    Adds ``n_words``, ``hit_words`` (positions from 0), their number ``n_hit``, the sorted distinct ``item_ids`` whose
    windows occur, and ``contaminated``. Null, empty and wordless texts match nothing, on either side. An item without
    an id causes hits but is not listed. Every row is judged on its own text, even if its id is null or repeated.
    """
    with releasing_steps(docs.sparkSession):
        item_windows = store(_item_windows(benchmark, window_words))
        findings = store(
            _aggregate_by_document(
                _search_in_blocks(docs, item_windows, shingle_words), item_windows
            ),
            keep=True,
        )
    return with_annotations(docs, findings, _contamination_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """The rows, unchanged, that ``find_contamination`` would call clean.

    Only the keys of contaminated documents are joined back, so no text is shuffled while those fit a broadcast.
    """
    with releasing_steps(docs.sparkSession):
        occurrences = _search_in_blocks(
            docs, store(_item_windows(benchmark, window_words)), shingle_words
        )
        contaminated = store(
            occurrences.where(F.col("phrase").isNotNull()).select(*DOC_KEY).distinct(),
            keep=True,
        )
    return drop_annotated(docs, contaminated)


def _search_in_blocks(
    docs: DataFrame, item_windows: DataFrame, shingle_words: int
) -> DataFrame:
    """The stored ``_occurrences`` of all windows, searched for block by block."""
    windows = item_windows.select(
        "phrase", "length", F.least("length", F.lit(shingle_words)).alias("width")
    )
    size, widths = windows.agg(
        F.sum(F.octet_length("phrase") + _ENTRY_BYTES), F.collect_set("width")
    ).first()
    blocks = math.ceil((size or 1) / BLOCK_BYTES)
    block = F.pmod(F.xxhash64("phrase"), F.lit(blocks))

    shingles = _document_shingles(
        select_keyed_texts(docs), sorted(widths) or [shingle_words]
    )
    found = (
        store(_find_occurrences(shingles, windows.where(block == index).distinct()))
        for index in range(blocks)
    )
    return reduce(DataFrame.unionByName, found)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text, blanked=SEPARATORS), " "), "")


def _shingle_hash(start: Column, width: int) -> Column:
    """The hash of ``width`` entries of ``words``. It equals the hash of their slice, without building the slice."""
    return F.xxhash64(*(F.get("words", start + step) for step in range(width)))


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _words(text_or_empty()).alias("words")).where(
        F.size("words") > 0
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    starts = items.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    )
    phrase = F.array_join(F.slice("words", F.col("start"), F.col("length")), " ")
    return starts.select("item_id", phrase.alias("phrase"), "length").distinct()


def _document_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """A row per position and shingle width. Generated code passes ``words`` along without copying it."""
    words = texts.select(*DOC_KEY, _words(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - 1, F.lit(0))
    positions = words.withColumn("position", F.explode(F.sequence(F.lit(0), last)))
    return positions.withColumn(
        "shingle",
        F.explode(F.array(*(_shingle_hash(F.col("position"), n) for n in widths))),
    )


def _select_rarest_shingles(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window's rarest shingle and its offset. Windows with a shingle that the corpus lacks are left out."""
    offsets = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    )
    shingle = F.xxhash64(
        F.slice(F.split("phrase", " "), F.col("offset") + 1, F.col("width"))
    )
    members = offsets.withColumn("shingle", shingle)

    wanted = F.broadcast(members.select("shingle").distinct())
    counts = shingles.join(wanted, "shingle", "left_semi").groupBy("shingle").count()
    rarity = F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset")
    rarest = (
        members.join(counts, "shingle", "left")
        .groupBy("phrase", "length")
        .agg(F.min(rarity).alias("rarest"))
    )
    return rarest.where(F.col("rarest.count") > 0).select(
        "phrase", "length", "rarest.shingle", "rarest.offset"
    )


def _find_occurrences(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the windows occur. Every document also gets a row for its first position, to report its word count."""
    prefixes = store(_select_rarest_shingles(shingles, windows)).withColumnRenamed(
        "shingle", "prefix"
    )
    start = F.col("position") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    contained = F.when(
        fits, F.array_join(F.slice("words", start + 1, F.col("length")), " ")
    ) == F.col("phrase")
    joined = shingles.join(
        F.broadcast(prefixes), (F.col("shingle") == F.col("prefix")) & contained, "left"
    )
    reported = joined.where(F.col("phrase").isNotNull() | (F.col("position") == 0))
    return reported.select(
        *DOC_KEY,
        F.size("words").alias("n_words"),
        "phrase",
        start.alias("start"),
        "length",
    )


def _aggregate_by_document(
    occurrences: DataFrame, item_windows: DataFrame
) -> DataFrame:
    matched = F.col("phrase").isNotNull()
    spans = F.collect_set(F.when(matched, F.struct("start", "length")))
    covered = F.transform(
        spans,
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    hits = occurrences.groupBy(*DOC_KEY).agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.array_distinct(F.flatten(covered))).alias("hit_words"),
    )

    owners = store(
        item_windows.groupBy("phrase").agg(F.collect_set("item_id").alias("owners"))
    )
    owned = salted_lookup_join(occurrences.where(matched), owners, ["phrase"], "inner")
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("owners"))))
    items = owned.groupBy(F.struct(*DOC_KEY).alias("key")).agg(
        item_ids.alias("item_ids")
    )
    return hits.join(items, F.struct(*DOC_KEY) == F.col("key"), "left").drop("key")


def _contamination_columns(found: Column) -> dict[str, Column]:
    return {
        "n_words": found["n_words"].cast("long"),
        "hit_words": found["hit_words"],
        "n_hit": F.size(found["hit_words"]).cast("long"),
        "item_ids": F.coalesce(found["item_ids"], F.array()),
        "contaminated": F.size(found["hit_words"]) > 0,
    }
