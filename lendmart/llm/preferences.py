"""Format conversation pairs for preference training, using only Spark SQL functions.

The common prefix of a chosen and a rejected conversation is rendered once, as the prompt. The
remaining turns on each side form its completion, with a character-level loss mask.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.scratch import store
from lendmart.operators.joins import lookup_join

TURNS_PER_CHUNK = 1024

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a message as `opening`, role, `separator`, text and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, message: Column) -> Column:
        return F.concat(F.lit(self.opening), message["role"], F.lit(self.separator))

    def render(self, message: Column) -> Column:
        return F.concat(self.header(message), message["text"], F.lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Build preference pairs from two tables of `conv_id`, `turn`, `role` and `text`.

    The inputs are aligned on `conv_id` and `turn`. Each pair has a `prompt`, its `prompt_turns`
    count, the `chosen` and `rejected` completions, and a loss mask for each completion. A mask
    lists the zero-based `start` and `end` character offsets of the text and closing of every
    message from the trained role. `status` is `ok`, `identical`, `no_chosen` or `no_rejected`;
    the last two mean that the named side has no turns after the prompt.

    To bound task memory, each row covers at most `turns_per_part` turn numbers. Longer pairs
    continue in rows with a higher `part`; concatenate the parts in order to get the full texts.

    Null text defaults to an empty string, a null role to the template's unknown role, and a null
    turn to -1. Rows with a null `conv_id` are dropped and duplicate rows are removed. Distinct
    messages with the same turn number form one turn, ordered by role and text. Other columns are
    ignored.
    """
    turns = store(_align_turns(chosen, rejected, template))
    joined_df = lookup_join(turns, store(_find_divergence(turns)), ["conv_id"])
    is_prompt = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    part = F.floor(
        (F.col("turn").cast("decimal(20)") - F.col("first_turn")) / turns_per_part
    )
    parts = joined_df.groupBy("conv_id", part.cast("long").alias("part"), "status").agg(
        F.count_if(is_prompt).alias("prompt_turns"),
        _collect_messages("chosen", is_prompt).alias("prompt"),
        *(_collect_messages(side, ~is_prompt).alias(side) for side in _SIDES),
    )
    return parts.select(
        "conv_id",
        "part",
        "status",
        "prompt_turns",
        *(_render_messages(name, template).alias(name) for name in ("prompt", *_SIDES)),
        *(_mask(side, template).alias(f"{side}_mask") for side in _SIDES),
    )


def _align_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return each side's messages per conversation and turn, and whether the sides differ."""

    def normalise_messages(df: DataFrame, side: str) -> DataFrame:
        role = F.coalesce(F.col("role").cast("string"), F.lit(template.unknown_role))
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        return df.filter(F.col("conv_id").isNotNull()).select(
            "conv_id",
            F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
            F.lit(side).alias("side"),
            F.struct(role.alias("role"), text.alias("text")).alias("message"),
        )

    def collect_side(side: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("message")))
        )

    messages = normalise_messages(chosen, "chosen").union(
        normalise_messages(rejected, "rejected")
    )
    turns = messages.groupBy("conv_id", "turn").agg(
        *(collect_side(side).alias(side) for side in _SIDES)
    )
    return turns.withColumn("differs", F.col("chosen") != F.col("rejected"))


def _find_divergence(turns: DataFrame) -> DataFrame:
    """Return each conversation's first turn, first divergent turn (`fork`) and status."""
    divergence_turn = F.min(F.when(F.col("differs"), F.col("turn")))
    status = F.when(divergence_turn.isNull(), "identical")
    for side in _SIDES:
        last_turn = F.max(F.when(F.size(side) > 0, F.col("turn")))
        status = status.when(
            last_turn.isNull() | (last_turn < divergence_turn), f"no_{side}"
        )
    return turns.groupBy("conv_id").agg(
        F.min("turn").alias("first_turn"),
        divergence_turn.alias("fork"),
        status.otherwise("ok").alias("status"),
    )


def _collect_messages(side: str, condition: Column) -> Column:
    turns = F.collect_list(
        F.when(condition, F.struct("turn", F.col(side).alias("messages")))
    )
    return F.flatten(F.sort_array(turns)["messages"])


def _render_messages(messages_col: str, template: ChatTemplate) -> Column:
    return F.array_join(F.transform(messages_col, template.render), "")


def _mask(messages_col: str, template: ChatTemplate) -> Column:
    """Compute mask spans from lengths, so template markers inside a text cannot shift them."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + F.length(template.header(message))
        end = acc["at"] + F.length(template.render(message))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(messages_col, initial, accumulate_spans)["spans"]
