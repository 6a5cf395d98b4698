"""Format preference pairs as a shared prompt and two completions with loss masks, using only built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.llm.corpus import join_materialized, store
from carepace.operators.skew import salted_lookup_join
from carepace.session import releasing_steps

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering chat messages. Defaults to ChatML.

    Each message is rendered as ``opening``, role, ``after_role``, text, ``closing``, ``separator``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, messages: Column) -> Column:
        return F.array_join(
            F.transform(messages, lambda message: self._rendered(message)), ""
        )

    def loss_mask(self, messages: Column) -> Column:
        """Return the spans of the rendered output that cover the trained role's text and closing delimiters.

        Offsets are in code points and ends are exclusive. Spans are computed from lengths alone, so template
        delimiters that appear inside a message cannot shift them.
        """

        def accumulate_spans(acc: Column, message: Column) -> Column:
            start = acc["offset"] + F.length(self._header(message))
            offset = acc["offset"] + F.length(self._rendered(message))
            span = F.struct(
                start.alias("start"), (offset - len(self.separator)).alias("end")
            )
            spans = F.when(
                message["role"] == self.trained_role, F.array_append(acc["spans"], span)
            )
            return F.struct(
                offset.alias("offset"), spans.otherwise(acc["spans"]).alias("spans")
            )

        initial = F.struct(F.lit(0), F.array()).cast(
            "struct<offset: int, spans: array<struct<start: int, end: int>>>"
        )
        return F.aggregate(messages, initial, accumulate_spans)["spans"]

    def _header(self, message: Column) -> Column:
        return F.concat(F.lit(self.opening), message["role"], F.lit(self.after_role))

    def _rendered(self, message: Column) -> Column:
        return F.concat(
            self._header(message), message["text"], F.lit(self.closing + self.separator)
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render each pair's longest common prefix of turns as ``prompt`` and the remaining turns as two completions.

    Both inputs have one row per message, with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Both sides of a pair use the same ``conv_id`` and turn numbering. The output columns are ``conv_id``, ``part``,
    ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask`` and ``rejected_mask``.

    Each pair produces one row (part 0) unless its turn numbers reach ``turns_per_part``. Longer pairs are split into
    parts whose texts concatenate in order, so no task has to hold an unbounded conversation in memory.

    If both sides are identical, all turns go into the prompt. If a side is missing, the prompt and that side's
    completion are empty. A null role becomes ``unknown``, null text becomes empty, and a null turn sorts first in
    part 0. Duplicate rows are dropped, and distinct messages in the same turn are ordered by role, then text. Rows with
    a null ``conv_id`` are ignored. Empty inputs produce no rows.
    """
    messages = _prepare_messages(chosen, True, turns_per_part).unionByName(
        _prepare_messages(rejected, False, turns_per_part)
    )
    parts = messages.groupBy("place").agg(
        F.sort_array(F.collect_set(F.when(F.col("is_chosen"), F.col("message")))).alias(
            "chosen"
        ),
        F.sort_array(
            F.collect_set(F.when(~F.col("is_chosen"), F.col("message")))
        ).alias("rejected"),
    )
    turn_matches = F.array_append(
        F.zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right)),
        False,
    )
    prefix_length = (
        F.when(F.col("after_fork"), 0)
        .otherwise(F.array_position(turn_matches, False) - 1)
        .cast("int")
    )
    with_prefix = parts.join(
        _parts_after_divergence(messages), "place", "left"
    ).withColumn("common", prefix_length)

    completions = {
        side: F.slice(side, F.col("common") + 1, F.size(side))
        for side in ("chosen", "rejected")
    }
    return with_prefix.select(
        "place.conv_id",
        "place.part",
        F.col("common").cast("long").alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, F.col("common"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _prepare_messages(
    turns: DataFrame, is_chosen: bool, turns_per_part: int
) -> DataFrame:
    turn = F.col("turn").cast("long")
    part_key = F.struct(
        "conv_id", F.floor(F.zeroifnull(turn) / turns_per_part).alias("part")
    )
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    message = F.struct(turn.alias("turn"), role.alias("role"), text.alias("text"))
    return turns.where(F.col("conv_id").isNotNull()).select(
        part_key.alias("place"),
        message.alias("message"),
        F.lit(is_chosen).alias("is_chosen"),
    )


def _parts_after_divergence(messages: DataFrame) -> DataFrame:
    """Return the parts after the first one in which a pair's chosen and rejected messages differ.

    Only pairs with a part other than 0 need checking, and messages are compared by hash rather than by full text.
    """
    digests = messages.select(
        "place.*",
        "is_chosen",
        F.unhex(F.sha2(F.to_json("message"), 256)).alias("digest"),
    )
    with releasing_steps(messages.sparkSession):
        multipart_ids = store(
            digests.where(F.col("part") != 0).select("conv_id").distinct()
        )
        by_message = join_materialized(
            digests, multipart_ids, ["conv_id"], "left_semi"
        ).groupBy("conv_id", "part", "digest")
        message_diffs = by_message.agg(
            (F.min("is_chosen") == F.max("is_chosen")).alias("one_sided")
        )
        parts = store(
            message_diffs.groupBy("conv_id", "part").agg(
                F.bool_or("one_sided").alias("differs")
            )
        )
        first_diffs = (
            parts.where("differs").groupBy("conv_id").agg(F.min("part").alias("fork"))
        )
        later_parts = salted_lookup_join(
            parts, first_diffs, ["conv_id"], "inner"
        ).where(F.col("part") > F.col("fork"))
        flagged_parts = later_parts.select(
            F.struct("conv_id", "part").alias("place"), F.lit(True).alias("after_fork")
        )
        return store(flagged_parts, keep=True)
