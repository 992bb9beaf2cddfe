"""Classify the HTML tables on result pages and extract their vendor rows.

All tables of a page are kept in a single array column, so selecting tables and columns requires
no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tenderlens.functions.arrays import position_where
from tenderlens.functions.dates import month_start
from tenderlens.functions.prices import extract_price
from tenderlens.operators.columns import with_computed
from tenderlens.operators.html import STRING_ARRAY, PageExtractor, parse_html

# Cell text as nested arrays, indexed by table, row and cell.
TABLES = PageExtractor(methodcaller("tables"), ArrayType(ArrayType(STRING_ARRAY)))

SELLER = "seller"


@dataclass(frozen=True)
class TableKind:
    """Rules for detecting a table kind, as regex patterns matched against lowercase headers."""

    name: str
    needs: str
    forbids: str | None
    roles: Mapping[str, str]

    def accepts(self, header_line: Column) -> Column:
        """Check that the header has a seller column and matches ``needs`` but not ``forbids``."""
        has_required = header_line.contains(SELLER) & header_line.rlike(self.needs)
        return (
            has_required & ~header_line.rlike(self.forbids)
            if self.forbids
            else has_required
        )


# Header patterns for the portal's two evaluation tables. The deposit (EMD) and local content
# (MII) status columns are excluded because they do not hold the vendor's status.
TECHNICAL = TableKind(
    name="technical",
    needs="status",
    forbids="price|value",
    roles={
        "seller_col": SELLER,
        "status_col": "^status(?!.*(?:emd|mii))",
        "remarks_col": "remark|reason",
    },
)
FINANCIAL = TableKind(
    name="financial",
    needs="price|value|amount|rank",
    forbids=None,
    roles={
        "seller_col": SELLER,
        "price_col": "price|value|amount",
        "rank_col": "rank|position",
    },
)
KINDS = (TECHNICAL, FINANCIAL)
ROLES = tuple(dict.fromkeys(role for kind in KINDS for role in kind.roles))


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per table cell, with its indices and the other page columns."""
    key_cols = pages.drop("html").columns
    return (
        parse_html(pages, tables=TABLES)
        .select(*key_cols, F.posexplode("tables").alias("table_idx", "rows"))
        .select(
            *key_cols,
            "table_idx",
            F.posexplode(_header_and_nonempty_rows("rows")).alias("row_idx", "cells"),
        )
        .select(
            *key_cols,
            "table_idx",
            "row_idx",
            F.posexplode("cells").alias("cell_idx", "cell_text"),
        )
        .distinct()
    )


def detect_layouts(pages: DataFrame) -> DataFrame:
    """Return the table index and each role's column index, per page and detected table kind."""
    key_cols = pages.drop("html").columns
    layouts = F.array_compact(F.array(*[f"{kind.name}_layout" for kind in KINDS]))
    return (
        _with_layouts(parse_html(pages, tables=TABLES))
        .select(*key_cols, F.inline(layouts))
        .distinct()
    )


def extract_vendor_rows(pages: DataFrame, kind: TableKind) -> DataFrame:
    """Extract the rows that have a vendor name from each page's table of the given kind."""
    key_cols = pages.drop("html").columns
    vendors = with_vendor_rows(parse_html(pages, tables=TABLES), kind)
    return vendors.select(*key_cols, F.inline(kind.name)).distinct()


def with_vendor_rows(pages: DataFrame, *kinds: TableKind) -> DataFrame:
    """Replace ``tables`` with a non-null array of vendor rows per kind, named after the kind."""
    table_exprs, vendor_exprs = {}, {}
    for kind in kinds:
        layout = F.col(f"{kind.name}_layout")
        table_col = f"{kind.name}_table"
        parse_rows = _technical_rows if kind is TECHNICAL else _financial_rows
        table_exprs[table_col] = _header_and_nonempty_rows(
            F.coalesce(F.get("tables", layout["table_idx"]), F.array())
        )
        vendor_exprs[kind.name] = parse_rows(F.col(table_col), layout)
    return (
        _with_layouts(pages, kinds)
        .transform(with_computed, **table_exprs)
        .transform(with_computed, **vendor_exprs)
        .select(*pages.drop("tables").columns, *vendor_exprs)
    )


def count_headers_by_month(pages: DataFrame) -> DataFrame:
    """Count pages by month and header line for all candidate evaluation tables.

    ``recognised`` is false if the header lacks the seller column or has no evaluation column.
    A sustained rise in such pages indicates that the portal was redesigned.
    """
    evaluation_pattern = "|".join(kind.needs for kind in KINDS)
    header_lines = F.array_distinct(F.transform("tables", _header_line))
    header_line = F.col("header_line")
    return (
        parse_html(pages.select("fetch_id", "fetched_at", "html"), tables=TABLES)
        .withColumn("header_line", F.explode(header_lines))
        .filter(header_line.rlike(f"{SELLER}|{evaluation_pattern}"))
        .groupBy(month_start("fetched_at").alias("fetch_month"), "header_line")
        .agg(F.count_distinct("fetch_id").alias("page_count"))
        .withColumn(
            "first_month", F.min("fetch_month").over(Window.partitionBy(header_line))
        )
        .withColumn(
            "recognised",
            header_line.contains(SELLER) & header_line.rlike(evaluation_pattern),
        )
    )


def _header_and_nonempty_rows(table: Column | str) -> Column:
    """Drop rows that have no cells, always keeping the header row."""
    return F.filter(table, lambda cells, row_idx: (row_idx == 0) | (F.size(cells) > 0))


def _header_line(table: Column) -> Column:
    return F.lower(F.array_join(F.get(table, 0), "|"))


def _with_layouts(pages: DataFrame, kinds: tuple[TableKind, ...] = KINDS) -> DataFrame:
    """Add ``<kind>_layout`` for the first table matching each kind, or null if none matches."""

    def find_table_index(kind: TableKind) -> Column:
        return position_where(F.transform("tables", _header_line), kind.accepts)

    def find_column_index(headers: Column, pattern: str | None) -> Column:
        if pattern is None:
            return F.lit(None).cast("int")
        return position_where(headers, lambda header: F.lower(header).rlike(pattern))

    def build_layout(kind: TableKind) -> Column:
        table_idx = F.col(f"{kind.name}_idx")
        headers = F.get(F.get("tables", table_idx), 0)
        role_indices = [
            find_column_index(headers, kind.roles.get(role)).alias(role)
            for role in ROLES
        ]
        layout = F.struct(
            F.lit(kind.name).alias("table_kind"),
            table_idx.alias("table_idx"),
            *role_indices,
        )
        return F.when(table_idx.isNotNull(), layout)

    indexed = with_computed(
        pages, **{f"{kind.name}_idx": find_table_index(kind) for kind in kinds}
    )
    return with_computed(
        indexed, **{f"{kind.name}_layout": build_layout(kind) for kind in kinds}
    )


def _technical_rows(table: Column, layout: Column) -> Column:
    """Parse rows with a vendor name and a status cell. Dropped rows still count as bidders."""
    rows = F.transform(
        table,
        lambda cells, row_idx: F.struct(
            row_idx.alias("row_idx"),
            F.get(cells, layout["seller_col"]).alias("vendor_name"),
            F.get(cells, layout["status_col"]).alias("status_flag"),
            F.get(cells, layout["remarks_col"]).alias("remarks"),
            (F.size(table) - 1).alias("num_bidders"),
        ),
    )
    return F.filter(rows, lambda row: _is_vendor(row) & row["status_flag"].isNotNull())


def _financial_rows(table: Column, layout: Column) -> Column:
    rows = F.transform(
        table,
        lambda cells, row_idx: F.struct(
            row_idx.alias("row_idx"),
            F.get(cells, layout["seller_col"]).alias("vendor_name"),
            extract_price(F.get(cells, layout["price_col"])).alias("vendor_price"),
            F.get(cells, layout["rank_col"]).alias("vendor_rank"),
        ),
    )
    return F.filter(rows, _is_vendor)


def _is_vendor(row: Column) -> Column:
    return (row["row_idx"] > 0) & (row["vendor_name"] != "")
