"""Detect and redact PII. Rows are processed independently, so no shuffle is needed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.pii.recognisers import RECOGNISERS, Recogniser
from tenderlens.llm.support.documents import with_text
from tenderlens.llm.support.expressions import (
    bind_once,
    prefix_scan,
    cumulative_sums,
    with_slicer,
)


@dataclass(frozen=True)
class PiiPolicy:
    """Recognisers and scoring settings for PII detection.

    Context words within ``context_chars`` on either side adjust a score by ``context_weight``.
    ``clue`` is a cheap prefilter regex that must match every text containing a span; texts that
    do not match are skipped.
    """

    recognisers: tuple[Recogniser, ...] = RECOGNISERS
    clue: str = "[0-9@]|::"
    min_score: float = 0.5
    context_chars: int = 40
    context_weight: float = 0.35

    @property
    def base_kinds(self) -> list[str]:
        """The PII kinds that are reported regardless of score."""
        return [
            recogniser.kind for recogniser in self.recognisers if recogniser.is_base
        ]


def find_pii(documents: DataFrame, policy: PiiPolicy = PiiPolicy()) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array of (start, end, kind, score) for each input row.

    Offsets are in code points and ends are exclusive. Matches of one kind are leftmost and
    non-overlapping, and a match that fails validation is dropped without a retry; different kinds
    may overlap. Spans are sorted by start, then by recogniser order in the policy. Null and empty
    texts have no spans, and long texts are not truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    return documents.select(
        "doc_id", _find_all_spans(F.col("text"), policy).alias("spans")
    )


def redact_pii(documents: DataFrame, policy: PiiPolicy = PiiPolicy()) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows and columns are
    preserved; only ``text`` and ``n_chars`` are updated. Null text stays null.
    """
    text = F.col("text")

    def redact_text(spans: Column) -> Column:
        redacted = with_slicer(
            text, lambda slicer: _redact_spans(spans, slicer, F.length(text))
        )
        return F.when(F.size(spans) == 0, text).otherwise(redacted)

    return with_text(documents, bind_once(_find_all_spans(text, policy), redact_text))


def _find_all_spans(text: Column, policy: PiiPolicy) -> Column:
    def search(
        valid_text: Column, slicer: Callable[[Column, Column], Column]
    ) -> Column:
        spans_by_kind = [
            _find_spans_of_kind(valid_text, slicer, i, policy)
            for i in range(len(policy.recognisers))
        ]
        return F.transform(
            F.sort_array(F.concat(*spans_by_kind)),
            lambda span: span.dropFields("place"),
        )

    spans = bind_once(
        F.make_valid_utf8(text),
        lambda col: with_slicer(col, lambda slicer: search(col, slicer)),
    )
    return F.when(text.rlike(policy.clue), spans).otherwise(F.array())


def _find_spans_of_kind(
    text: Column,
    slicer: Callable[[Column, Column], Column],
    recogniser_index: int,
    policy: PiiPolicy,
) -> Column:
    """Find one recogniser's spans, deriving offsets from cumulative match and gap lengths."""
    recogniser = policy.recognisers[recogniser_index]
    context_chars = F.lit(policy.context_chars)

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            start = end - F.length(matches[index])
            left_context = slicer(F.greatest(start - context_chars, F.lit(0)), start)
            context = F.concat_ws(" ", left_context, slicer(end, end + context_chars))
            span = F.struct(
                start.alias("start"),
                F.lit(recogniser_index).alias("place"),
                end.alias("end"),
                F.lit(recogniser.kind).alias("kind"),
                _score_match(context, recogniser, policy.context_weight).alias("score"),
            )
            return F.when(recogniser.confirm(matches[index]), span)

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        min_score = 0.0 if recogniser.is_base else policy.min_score
        return F.filter(
            F.transform(cumulative_sums(offset_deltas), build_span),
            lambda span: span["score"] >= min_score,
        )

    def locate_matches(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, recogniser.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), locate_matches
    )


def _score_match(context: Column, recogniser: Recogniser, weight: float) -> Column:
    score = F.lit(recogniser.score)
    for words, adjustment in (
        (recogniser.supporting, weight),
        (recogniser.opposing, -weight),
    ):
        if words:
            alternatives = "|".join(rf"\Q{word}\E" for word in words)
            has_context_word = context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"
            )
            score += F.when(has_context_word, adjustment).otherwise(0.0)
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2)


def _redact_spans(
    spans: Column, slicer: Callable[[Column, Column], Column], text_length: Column
) -> Column:
    def build_redacted_text(running_max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slicer(previous_end, span["start"]), placeholder),
            )

        suffix = slicer(F.element_at(running_max_ends, -1), text_length)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return bind_once(
        prefix_scan(spans["end"], lambda left, right: F.greatest(left, right)),
        build_redacted_text,
    )
