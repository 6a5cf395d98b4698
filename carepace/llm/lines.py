"""Removal of boilerplate: lines that many documents share. Uses built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.llm.corpus import (
    DOC_KEY,
    WHITESPACE,
    bind_once,
    select_keyed_texts,
    lower_ascii,
    store,
    text_or_empty,
    with_annotations,
)
from carepace.operators.skew import salted_lookup_join
from carepace.session import releasing_steps

_DIGEST_BYTES = 16


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop each line that ``min_documents`` documents hold, from all of them but the one with the largest id.

    Lines end at ``\\n`` and are compared without ASCII white space at their ends and with A to Z in lower case. Those
    that are then shorter than ``min_length`` code points always stay. ``text`` becomes the remaining lines, unchanged
    and in order; ``n_lines`` counts the lines before and ``n_dropped`` those that went.

    A null or empty text is one empty line and stays as it is. Rows with the same id count as one document, and so do
    repeats of a line inside one. A row without an id loses common lines but does not help to make them common.

    Only digests and positions are counted and joined, with common digests salted. The texts move at most once.
    """
    with releasing_steps(docs.sparkSession):
        lines = store(_line_digests(select_keyed_texts(docs), min_length))
        holders = lines.groupBy("digest").agg(
            F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper")
        )
        common = store(holders.where(F.col("n") >= min_documents).drop("n"))
        dropped = salted_lookup_join(lines, common, ["digest"], "inner").where(
            ~F.col("doc_id").eqNullSafe(F.col("keeper"))
        )
        findings = store(
            dropped.groupBy(*DOC_KEY).agg(F.collect_set("position").alias("positions")),
            keep=True,
        )
    return with_annotations(
        docs, findings, lambda found: _reassemble_text(found["positions"])
    )


def _line_digests(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    digest = F.substring(F.unhex(F.sha2(lower_ascii(stripped), 256)), 1, _DIGEST_BYTES)
    return lines.where(F.length(stripped) >= min_length).select(
        *DOC_KEY, "position", digest.alias("digest")
    )


def _reassemble_text(dropped: Column) -> dict[str, Column]:
    def remaining(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    all_lines = F.split(text_or_empty(), "\n")
    return {
        "text": F.when(dropped.isNull(), F.col("text")).otherwise(
            bind_once(all_lines, remaining)
        ),
        "n_lines": F.size(all_lines).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size(dropped)).cast("long"),
    }
