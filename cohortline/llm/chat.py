"""Build chat samples from each participant's perspective, using only DataFrame functions.

A conversation with n speakers produces n samples. In each, one speaker is the assistant and the
others are users identified by name. Only assistant messages contribute to the training loss.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from cohortline.llm.corpus import stored, text_or_empty
from cohortline.operators.joins import lookup_join
from cohortline.operators.rows import select_evaluated_once
from cohortline.operators.series import cumulative_window

# ChatML markers that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
_TURN_ORDER = ("unnumbered", "turn", "speaker", "text")


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render `turns_df` (`conv_id`, `turn`, `text` and `speaker_col`) once per participant.

    Each sample has `conv_id`, `part`, `assistant` (the speaker in that role), `messages` (`role`,
    `name`, `content`, `trained`), the ChatML `text` and its loss mask `loss_spans`: the code point
    range [`start`, `end`) of each assistant message's content and end marker.

    Conversations longer than `max_turns` are split into parts, numbered from 0, to bound task
    memory. Each part repeats the leading system turns, in addition to its `max_turns`, and is
    rendered for all participants. A participant with no turns in a part has no loss spans in it.

    `system` is not a participant: its turns keep that role in every sample, and system-only
    conversations produce no samples. Ties on turn number are broken by speaker and text, and null
    turn numbers sort last. Rows are deduplicated. A null speaker becomes `unknown`, null text
    becomes empty and null ids form one conversation. ChatML markers in the text are escaped to
    prevent turn injection.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    cleaned_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(col(speaker_col), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty().alias("text"),
    )
    turn_counts_df = cleaned_df.groupBy("conversation").count()
    long_keys_df = stored(
        turn_counts_df.filter(col("count") > max_turns).select("conversation")
    )
    short_df = lookup_join(
        cleaned_df, long_keys_df, ["conversation"], "left_anti"
    ).withColumn("part", lit(0))
    participants = array_except("turns.speaker", array(lit(SYSTEM)))
    unsplit_df = _collect_turns(short_df).withColumn("participants", participants)
    split_df = _split_into_parts(
        lookup_join(cleaned_df, long_keys_df, ["conversation"], "left_semi"), max_turns
    )
    perspectives_df = unsplit_df.unionByName(split_df).select(
        "conversation.conv_id",
        "part",
        "turns",
        explode("participants").alias("assistant"),
    )
    messages = transform("turns", _build_message).alias("messages")
    samples_df = select_evaluated_once(
        perspectives_df, messages, keep=["conv_id", "part", "assistant"]
    )
    text = array_join(transform("messages", _render_message), "")
    return samples_df.withColumns(
        {"text": text, "loss_spans": _loss_spans(col("messages"))}
    )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    turns = sort_array(collect_set(struct(*_TURN_ORDER)))
    return turns_df.groupBy("conversation", "part").agg(turns.alias("turns"))


def _split_into_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into parts that each repeat the system prompt and all `participants`."""
    partitioned_df = turns_df.distinct().repartitionByRange(
        "conversation", *_TURN_ORDER
    )
    blocks_df = stored(partitioned_df.withColumn("block", spark_partition_id()))
    block_offset = F.sum("count").over(
        cumulative_window("block", "conversation")
    ) - col("count")
    offsets_df = (
        blocks_df.groupBy("conversation", "block")
        .count()
        .withColumn("before", block_offset)
    )
    row_in_block = row_number().over(
        Window.partitionBy("conversation", "block").orderBy(*_TURN_ORDER)
    )
    part = floor((col("before") + row_in_block - 1) / max_turns)
    numbered_df = blocks_df.join(offsets_df, ["conversation", "block"]).withColumn(
        "part", part
    )
    parts_df = lookup_join(
        _collect_turns(numbered_df),
        _get_conversation_context(blocks_df),
        ["conversation"],
    )
    prompt_prefix = F.filter("prompt", lambda turn: turn < col("turns")[0])
    turns = coalesce(concat(prompt_prefix, "turns"), "turns").alias("turns")
    return parts_df.select("conversation", "part", turns, "participants")


def _get_conversation_context(turns_df: DataFrame) -> DataFrame:
    """Return each conversation's `participants` and `prompt` (its leading system turns, if any)."""
    turn = struct(*_TURN_ORDER)
    is_system = col("speaker") == SYSTEM
    grouped_participant_turns = turns_df.filter(~is_system).groupBy("conversation")
    participants_df = stored(
        grouped_participant_turns.agg(
            collect_set("speaker").alias("participants"), F.min(turn).alias("first")
        )
    )
    system_turns_df = lookup_join(
        turns_df.filter(is_system),
        participants_df.drop("participants"),
        ["conversation"],
    )
    grouped_prompt_turns = system_turns_df.filter(turn < col("first")).groupBy(
        "conversation"
    )
    prompts_df = grouped_prompt_turns.agg(
        sort_array(collect_list(turn)).alias("prompt")
    )
    return participants_df.drop("first").join(prompts_df, "conversation", "left")


def _build_message(turn: Column) -> Column:
    is_assistant = turn["speaker"] == col("assistant")
    is_system = turn["speaker"] == SYSTEM
    return struct(
        when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        when(
            ~is_assistant & ~is_system, regexp_replace(turn["speaker"], r"[\s|]", "_")
        ).alias("name"),
        regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<| $1 |>").alias(
            "content"
        ),
        is_assistant.alias("trained"),
    )


def _render_header(message: Column) -> Column:
    return concat(lit(START), concat_ws(" name=", message["role"], message["name"]))


def _render_message(message: Column) -> Column:
    return concat(
        _render_header(message), lit("\n"), message["content"], lit(f"{END}\n")
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + length(_render_header(message)) + 1
        end = start + length(message["content"]) + len(END)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    initial = struct(lit(0).alias("offset"), empty_spans.alias("spans"))
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
