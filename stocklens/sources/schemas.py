"""Declared schemas of the input tables.

The data comes from two ERP systems, ``a`` and ``b``. Their IDs overlap but are unrelated; only
product and branch codes are shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stocklens.functions.locations import STAGING_REASONS

ID = LongType()
TEXT = StringType()
FLAG = BooleanType()
QUANTITY = DecimalType(18, 4)
WEEKS = IntegerType()
DAY = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "erp_branches": _build_schema(branch_id=ID, erp=TEXT, branch_code=TEXT),
    "stock_locations": _build_schema(
        location_id=ID,
        erp=TEXT,
        branch_id=ID,
        parent_id=ID,
        location_name=TEXT,
        location_usage=TEXT,
        is_transit_so=FLAG,
        is_transit_to=FLAG,
        **{f"is_staging_{reason}": FLAG for reason in STAGING_REASONS},
    ),
    "erp_products": _build_schema(
        product_id=ID, erp=TEXT, default_code=TEXT, barcode=TEXT
    ),
    "product_master": _build_schema(
        default_code=TEXT,
        product_category=TEXT,
        sub_category=TEXT,
        product_name=TEXT,
        unit_cost=QUANTITY,
        replaced_by=TEXT,
    ),
    "stock_balances": _build_schema(
        product=TEXT,
        branch=TEXT,
        stock_view=TEXT,
        available_spot=QUANTITY,
        physical=QUANTITY,
    ),
    "stock_quants": _build_schema(
        quant_id=ID, product_id=ID, location_id=ID, quantity=QUANTITY, in_date=TIMESTAMP
    ),
    "open_purchases": _build_schema(
        product_code=TEXT, branch_code=TEXT, purchase_quantity_po=QUANTITY
    ),
    "order_headers": _build_schema(
        order_id=ID,
        order_type=TEXT,
        order_name=TEXT,
        order_status=TEXT,
        supplier_id=ID,
        source_branch_id=ID,
        destination_branch_id=ID,
        ordered_at=TIMESTAMP,
        eta=TIMESTAMP,
    ),
    "order_lines": _build_schema(
        order_line_id=ID,
        order_type=TEXT,
        order_id=ID,
        product_id=ID,
        branch_id=ID,
        ordered_quantity=QUANTITY,
        received_quantity=QUANTITY,
    ),
    "stock_pickings": _build_schema(
        picking_id=ID,
        origin=TEXT,
        picking_state=TEXT,
        date_done=TIMESTAMP,
        backorder_id=ID,
    ),
    "stock_moves": _build_schema(
        move_id=ID,
        product_id=ID,
        location_id=ID,
        location_dest_id=ID,
        move_date=TIMESTAMP,
        quantity=QUANTITY,
        move_state=TEXT,
    ),
    "invoice_lines": _build_schema(
        line_id=ID,
        product_code=TEXT,
        branch_code=TEXT,
        invoice_date=DAY,
        quantity_invoiced=QUANTITY,
        data_type=TEXT,
        loaded_at=TIMESTAMP,
    ),
}

# The twelve tables above make up an extract. Only the replenishment plan reads the tables below.
REPORT_TABLES = tuple(SCHEMAS)

SCHEMAS |= {
    "freight_rates": _build_schema(
        lane_id=ID,
        from_branch=TEXT,
        to_branch=TEXT,
        lead_weeks=WEEKS,
        cost_per_kg=QUANTITY,
    ),
    "supplier_prices": _build_schema(
        offer_id=ID,
        product_code=TEXT,
        supplier_id=ID,
        to_branch=TEXT,
        lead_weeks=WEEKS,
        unit_price=QUANTITY,
    ),
    "planning_costs": _build_schema(
        cost_id=ID,
        product_code=TEXT,
        weight_kg=QUANTITY,
        holding_cost=QUANTITY,
        shortage_cost=QUANTITY,
    ),
}


class SchemaMismatch(ValueError):
    """Raised when an input or a declared column is missing, or a column has the wrong type."""


def conform_to_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Select the table's declared columns, or raise `SchemaMismatch` listing all validation errors."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table_name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatch(f"Input table {table_name}: {'; '.join(errors)}")
    return (
        df
        if list(actual_types) == SCHEMAS[table_name].names
        else df.select(*SCHEMAS[table_name].names)
    )
