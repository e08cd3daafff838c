"""Reconcile the shipment and invoice feeds, either of which may lag the other by any amount.

A stream-stream join would need a watermark and so drop late rows. Instead, state is kept in two
tables: invoices and open shipments. Each batch joins its shipments against the first and its
invoices against the second.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode, floor, lit, unix_date

from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.functions.dates import cast_to_date, days_between
from stocklens.functions.quantities import cast_decimals_to_double
from stocklens.operators.ledger import completed_moves, with_product_code
from stocklens.operators.measures import drop_null_keys, drop_nulls, union_by_name
from stocklens.operators.sales import filter_sale_lines
from stocklens.sources.extract import Extract, Source
from stocklens.sources.tables import TOMBSTONE_COLUMN
from stocklens.sources.workspace import cached
from stocklens.streaming.runner import FILES_PER_BATCH, StreamRun, build_range_filter

# An invoice clears a shipment of the same goods if it is dated on the ship date or up to this many days after.
GRACE_DAYS = 7

_MATCH_COLUMNS = (*KEY, "quantity")


def stream_uninvoiced_shipments(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of system b's shipments that have no matching invoice within a week."""
    run = StreamRun(spark, source, target, files_per_batch, interval)
    shipments = _select_shipments(
        run.inputs.replacing(stock_moves=run.feed("stock_moves"))
    )
    invoices = _select_invoices(run.feed("invoice_lines"))
    invoices_table = run.table("invoiced", invoices.columns, invoices.schema)
    open_shipments_table = run.table("open_shipments", ["move_id"], shipments.schema)

    def apply_batch(batch: DataFrame, _: int) -> None:
        with (
            cached(
                drop_nulls(batch, "move_id").select(*shipments.columns)
            ) as new_shipments,
            cached(
                drop_nulls(batch, "invoice_date").select(*invoices.columns).distinct()
            ) as new_invoices,
        ):
            date_filter = build_range_filter(
                _explode_clearing_dates(new_shipments), "invoice_date"
            )
            candidate_invoices = invoices_table.read(
                date_filter, among=new_shipments.select(*_MATCH_COLUMNS)
            )
            unmatched = _match_shipments(
                new_shipments,
                union_by_name(candidate_invoices, new_invoices),
                "left_anti",
            )
            cleared = _match_shipments(
                open_shipments_table.read(among=new_invoices.select(*_MATCH_COLUMNS)),
                new_invoices,
                "left_semi",
            )
            open_shipments_table.upsert(
                union_by_name(
                    unmatched, cleared.withColumn(TOMBSTONE_COLUMN, lit(True))
                )
            )
            invoices_table.upsert(new_invoices)

    run.process(union_by_name(shipments, invoices), apply_batch)
    is_overdue = col("ship_date") < lit(as_of - timedelta(days=GRACE_DAYS))
    return cast_decimals_to_double(
        open_shipments_table.read().withColumn("overdue", is_overdue)
    )


def _select_shipments(tables: Extract) -> DataFrame:
    to_buyer = col("location_dest_id") == tables.conventions.buyer_location
    moves = with_product_code(
        tables, completed_moves(tables).filter(to_buyer & (col("quantity") > 0))
    )
    branch = col("from_branch").alias("branch_code")
    ship_date = cast_to_date("move_date").alias("ship_date")
    return drop_null_keys(
        moves.select("move_id", "product_code", branch, ship_date, "quantity")
    )


def _select_invoices(lines: DataFrame) -> DataFrame:
    lines = drop_nulls(filter_sale_lines(lines), *KEY, "invoice_date").filter(
        col("data_type") == "erp_b"
    )
    return lines.select(
        "invoice_date", *KEY, col("quantity_invoiced").alias("quantity")
    )


def _explode_clearing_dates(shipments: DataFrame) -> DataFrame:
    dates = array(
        *(date_add("ship_date", days_after) for days_after in range(GRACE_DAYS + 1))
    )
    return shipments.select(explode(dates).alias("invoice_date"))


def _match_shipments(shipments: DataFrame, invoices: DataFrame, how: str) -> DataFrame:
    """Semi or anti join shipments to the distinct invoices that clear them.

    This is a range join with bins the length of the grace period. Each invoice is replicated to the
    two bins it can match, so a shipment is compared with a few invoices, not its key's full history.
    """

    def date_bin(date_col: str, days_back: int = 0) -> Column:
        return floor((unix_date(date_col) - days_back) / GRACE_DAYS)

    binned_invoices = invoices.withColumn(
        "block",
        explode(array(date_bin("invoice_date"), date_bin("invoice_date", GRACE_DAYS))),
    )
    join_conditions = [
        col(f"shipment.{name}") == col(f"invoice.{name}") for name in _MATCH_COLUMNS
    ]
    join_conditions += [
        date_bin("ship_date") == col("block"),
        days_between("ship_date", "invoice_date").between(0, GRACE_DAYS),
    ]
    return shipments.alias("shipment").join(
        binned_invoices.alias("invoice"), join_conditions, how
    )
