"""Run jobs directly against the source relations in the ERP databases.

An extract unions relations with similar schemas into one table, such as the products of both systems.
When the eighteen relations are available separately, for example through Spark's JDBC reader, this
module exposes them as an extract without copying them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ByteType, DataType, DecimalType, IntegerType, ShortType

from stocklens.config import Conventions
from stocklens.sources.extract import Extract
from stocklens.sources.schemas import FLAG, ID, QUANTITY, SCHEMAS, SchemaMismatch


@dataclass(frozen=True)
class Relation:
    """Mapping from a source relation to its target table.

    `kept` and `renamed` list the columns the report reads. `tags` are constant columns added to every row.
    """

    table: str
    kept: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from source column names to target column names."""
        target_to_source = {
            target_col: source_col for source_col, target_col in self.renamed.items()
        }
        return {
            target_to_source.get(target_col, target_col): target_col
            for target_col in SCHEMAS[self.table].names
            if target_col not in self.tags
        }


_STOCK_COLUMNS = ("product", "branch", "available_spot", "physical")
_FLAG_COLUMNS = tuple(
    column.name for column in SCHEMAS["stock_locations"] if column.dataType == FLAG
)
_BRANCH_COLUMN_MAP = {"id": "branch_id", "code": "branch_code"}
_A, _B = {"erp": "a"}, {"erp": "b"}
_PURCHASE = {"order_type": "purchase"}
_TRANSFER = {"order_type": "transfer"}

# The relations that the report reads, with the columns it needs from each.
RELATIONS = {
    "a_dc_stock": Relation("stock_balances", _STOCK_COLUMNS, tags={"stock_view": "dc"}),
    "a_branch_stock": Relation(
        "stock_balances", _STOCK_COLUMNS, tags={"stock_view": "branch"}
    ),
    "a_quants": Relation("stock_quants", ("product_id", "location_id", "quantity")),
    "a_locations": Relation(
        "stock_locations",
        ("branch_id", *_FLAG_COLUMNS),
        {"id": "location_id", "usage": "location_usage"},
        _A,
    ),
    "a_products": Relation("erp_products", ("default_code",), {"id": "product_id"}, _A),
    "a_branches": Relation("erp_branches", (), _BRANCH_COLUMN_MAP, _A),
    "a_po_lines": Relation(
        "order_lines", ("order_id", "product_id", "branch_id"), tags=_PURCHASE
    ),
    "a_pos": Relation(
        "order_headers", (), {"id": "order_id", "name": "order_name"}, _PURCHASE
    ),
    "a_pickings": Relation(
        "stock_pickings", ("origin", "date_done"), {"state": "picking_state"}
    ),
    "a_transfer_lines": Relation(
        "order_lines", ("product_id",), {"transfer_order_id": "order_id"}, _TRANSFER
    ),
    "a_transfers": Relation(
        "order_headers",
        ("destination_branch_id", "eta"),
        {"id": "order_id", "status": "order_status"},
        _TRANSFER,
    ),
    "b_moves": Relation(
        "stock_moves",
        ("product_id", "location_id", "location_dest_id"),
        {"date": "move_date"},
    ),
    "b_products": Relation("erp_products", ("default_code",), {"id": "product_id"}, _B),
    "b_locations": Relation(
        "stock_locations", ("branch_id",), {"id": "location_id"}, _B
    ),
    "b_branches": Relation("erp_branches", (), _BRANCH_COLUMN_MAP, _B),
    "open_purchases": Relation(
        "open_purchases", ("product_code", "branch_code", "purchase_quantity_po")
    ),
    "invoices": Relation(
        "invoice_lines",
        ("product_code", "branch_code", "invoice_date", "quantity_invoiced"),
    ),
    "product_master": Relation(
        "product_master",
        ("default_code", "product_category", "sub_category", "product_name"),
    ),
}


def extract_from_relations(
    spark: SparkSession,
    relations: Mapping[str, DataFrame],
    conventions: Conventions = Conventions(),
    report_only: bool = False,
) -> Extract:
    """Create an extract from DataFrames keyed by the names in `RELATIONS`.

    Numeric widths vary between databases, so any type that can be upcast losslessly to the declared type
    is accepted. A missing column or incompatible type raises `SchemaMismatch`. With `report_only`,
    columns that the report does not read are optional, and the extract must not be used for other jobs.
    """

    def load_table(table: str) -> DataFrame:
        relation_names = (
            name for name, relation in RELATIONS.items() if relation.table == table
        )
        return reduce(
            DataFrame.unionByName,
            (
                _conform_relation(name, relations[name], report_only)
                for name in relation_names
            ),
        )

    return Extract(spark, load_table, conventions)


def _conform_relation(name: str, df: DataFrame, report_only: bool) -> DataFrame:
    relation = RELATIONS[name]
    target_schema = SCHEMAS[RELATIONS[name].table]
    required_columns = (
        [*relation.kept, *relation.renamed] if report_only else relation.columns
    )
    if missing_columns := [
        column for column in required_columns if column not in df.columns
    ]:
        raise SchemaMismatch(
            f"Relation {name} lacks the columns {', '.join(missing_columns)}"
        )

    column_exprs = {column: lit(tag) for column, tag in relation.tags.items()}
    for source_col, target_col in relation.columns.items():
        if source_col in df.columns:
            source_type = df.schema[source_col].dataType
            target_type = target_schema[target_col].dataType
            if not _can_upcast(source_type, target_type):
                raise SchemaMismatch(
                    f"Relation {name}: column {source_col} is {source_type.simpleString()}, not {target_type.simpleString()}"
                )
            column_exprs[target_col] = col(source_col)
    return df.select(
        *(
            column_exprs.get(column.name, lit(None))
            .cast(column.dataType)
            .alias(column.name)
            for column in target_schema
        )
    )


def _can_upcast(source_type: DataType, target_type: DataType) -> bool:
    if target_type == QUANTITY and isinstance(source_type, DecimalType):
        return (
            source_type.scale <= target_type.scale
            and source_type.precision - source_type.scale
            <= target_type.precision - target_type.scale
        )
    return source_type == target_type or (
        target_type in (ID, QUANTITY)
        and source_type in (ByteType(), ShortType(), IntegerType())
    )
