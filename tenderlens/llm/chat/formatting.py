"""Flatten conversations of typed parts into training text with a loss mask and attachments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.chat.parts import PartFlattener, TokenCosts, segment
from tenderlens.llm.chat.template import PLACEHOLDER, ChatTemplate
from tenderlens.llm.support.expressions import (
    coalesce_empty,
    cumulative_sums,
    with_slicer,
)

TURNS_PER_SECTION = 1024


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Format messages (``conv_id``, ``turn``, ``role``, ``parts``; see ``parts.PART_FIELDS``).

    Each conversation produces one row per ``section`` of ``turns_per_section`` turn numbers, so
    very long ones are distributed across tasks; nearly all fit in section 0. Each row contains:

    * ``text``: the turns in order, with each part on its own line and each attachment replaced by
      a placeholder like ``<|image_1|>``, numbered sequentially within the section;
    * ``loss_spans``: (start, end) code point offsets of the text parts from trained roles;
    * ``attachments``: (number, type, uri, tokens, start, end) of each placeholder;
    * ``attachment_tokens``: the total number of tokens the placeholders expand to.

    Null roles, text and part lists are treated as empty. Turns with the same number are ordered by
    role and content, and duplicate rows are kept as separate turns. Turns without a number form
    the null section, which comes last; those with a null ``conv_id`` form one conversation. Text
    is never truncated, other columns are ignored, and empty input produces empty output.
    """
    flattener = PartFlattener(template, costs)
    content = F.transform(F.coalesce("parts", F.array()), flattener.visit)
    turn = F.struct(
        "turn", coalesce_empty("role").alias("role"), content.alias("content")
    )
    section = F.floor(F.col("turn") / turns_per_section).alias("section")
    group_keys = ["conv_id", "section"]

    grouped_turns = messages.select("conv_id", section, turn.alias("turn")).groupBy(
        *group_keys
    )
    sorted_turns = grouped_turns.agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    segments = F.flatten(F.transform("turns", lambda x: _add_turn_markers(x, template)))
    segments_with_offsets = (
        sorted_turns.select(*group_keys, segments.alias("segments"))
        .withColumn("segments", _number_attachments(F.col("segments")))
        .withColumn("segments", _add_segment_offsets(F.col("segments")))
    )
    attachments = F.filter("segments", _is_attachment)
    token_count = F.aggregate(
        attachments["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return segments_with_offsets.select(
        *group_keys,
        F.array_join("segments.text", "").alias("text"),
        _select_struct_fields(
            F.filter("segments", lambda x: x["trained"]), "start", "end"
        ).alias("loss_spans"),
        _select_struct_fields(
            attachments, "number", "type", "uri", "tokens", "start", "end"
        ).alias("attachments"),
        token_count.alias("attachment_tokens"),
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by the loss spans of a ``format_conversations`` row."""
    span_texts = with_slicer(
        F.col("text"),
        lambda slicer: F.transform(
            "loss_spans", lambda x: slicer(x["start"], x["end"])
        ),
    )
    return F.array_join(F.transform(span_texts, template.unescape), "")


def _add_turn_markers(turn: Column, template: ChatTemplate) -> Column:
    """Wrap a turn's segments in turn markers and set the ``trained`` flag on each segment."""

    def build_markup(*fragments: Column | str) -> Column:
        text = F.concat(*map(F.lit, fragments))
        return F.array(segment("markup", text).withField("trained", F.lit(False)))

    def format_part(part: Column, index: Column) -> Column:
        is_trained = turn["role"].isin(*template.trained_roles) & (
            part["type"] == "text"
        )
        line_break = build_markup(F.when(index > 0, "\n").otherwise(""))
        return F.concat(line_break, F.array(part.withField("trained", is_trained)))

    return F.concat(
        build_markup(
            template.turn_start, template.escape(turn["role"]), template.role_end
        ),
        F.flatten(F.transform(turn["content"], format_part)),
        build_markup(template.turn_end),
    )


def _is_attachment(piece: Column) -> Column:
    return piece["tokens"].isNotNull()


def _number_attachments(segments: Column) -> Column:
    """Number the attachments sequentially and set each one's text to its placeholder."""

    def assign_number(piece: Column, number: Column) -> Column:
        text = F.coalesce(
            piece["text"], F.format_string(PLACEHOLDER, piece["type"], number)
        )
        return piece.withField("text", text).withField("number", number)

    running_counts = cumulative_sums(
        F.transform(segments, lambda x: _is_attachment(x).cast("int"))
    )
    return F.zip_with(segments, running_counts, assign_number)


def _add_segment_offsets(segments: Column) -> Column:
    """Add each segment's ``start`` and ``end`` offsets within the full text."""

    def add_offsets(piece: Column, end: Column) -> Column:
        return piece.withField("start", end - F.length(piece["text"])).withField(
            "end", end
        )

    end_offsets = cumulative_sums(F.transform(segments, lambda x: F.length(x["text"])))
    return F.zip_with(segments, end_offsets, add_offsets)


def _select_struct_fields(structs: Column, *fields: str) -> Column:
    return F.transform(
        structs, lambda x: F.struct(*[x[field].alias(field) for field in fields])
    )
