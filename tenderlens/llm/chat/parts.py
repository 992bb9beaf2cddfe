"""Typed message parts and the visitor that converts each one to a text segment."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.chat.template import ChatTemplate
from tenderlens.llm.support.expressions import coalesce_empty

# Schema of a message part. Each part type uses a subset of the fields and leaves the rest null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def with_text_parts(messages: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each message's plain ``text`` as a single text part."""
    field_values = {"type": F.lit("text"), "text": F.col("text")}
    fields = (
        field_values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return messages.withColumn("parts", F.array(F.struct(*fields)))


def segment(
    segment_type: str,
    text: Column | None = None,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """Build a conversation segment struct. Attachments have ``tokens``; their text is set later."""
    return F.struct(
        F.lit(segment_type).alias("type"),
        F.lit(text).cast("string").alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(tokens).cast("long").alias("tokens"),
    )


class PartVisitor(ABC):
    """Builds a single column expression that dispatches on the part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on type, treating null or unknown as a document if ``uri`` is set, else text."""
        part_type = F.lower(part["type"])
        return (
            F.when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(
                (part_type == "document") | part["uri"].isNotNull(), self.document(part)
            )
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Handle a text part, which has ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Handle an image part, which has ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Handle an audio part, which has ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Handle a document part, which has ``uri`` and ``pages``."""


@dataclass(frozen=True)
class TokenCosts:
    """A model's token costs per placeholder; ``unknown`` applies when there is no positive size."""

    patch_pixels: int = 28
    per_audio_second: int = 25
    per_page: int = 256
    unknown: int = 256


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Converts a part to a ``segment``: escaped text, or an attachment with its token count."""

    template: ChatTemplate
    costs: TokenCosts

    def text(self, part: Column) -> Column:
        return segment("text", self.template.escape(coalesce_empty(part["text"])))

    def image(self, part: Column) -> Column:
        width_patches, height_patches = (
            F.when(
                part[dimension] > 0, F.ceil(part[dimension] / self.costs.patch_pixels)
            )
            for dimension in ("width", "height")
        )
        return self._attachment("image", part, width_patches * height_patches)

    def audio(self, part: Column) -> Column:
        frames = part["seconds"] * self.costs.per_audio_second
        return self._attachment("audio", part, F.when(frames < 2**31, F.ceil(frames)))

    def document(self, part: Column) -> Column:
        return self._attachment(
            "document", part, part["pages"].cast("long") * self.costs.per_page
        )

    def _attachment(self, part_type: str, part: Column, tokens: Column) -> Column:
        token_count = F.when(tokens > 0, tokens).otherwise(self.costs.unknown)
        return segment(part_type, uri=part["uri"], tokens=token_count)
