"""Weekly purchase and transfer planning for the whole branch network.

Spark nets each branch's stock, receipts and forecast demand per week. Lanes and supplier offers
have no capacity limits, so each product is planned independently. Products with no projected
shortage skip the solver; each of the others is a small min-cost flow problem over lanes and weeks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stocklens.config import DEFAULT_AS_OF, DEFAULT_LEAD_DAYS, KEY
from stocklens.functions.dates import timestamp_ntz_literal, weeks_since
from stocklens.functions.quantities import (
    from_ticks,
    clamp_non_negative,
    coalesce_zero,
    ticks,
)
from stocklens.operators import orders
from stocklens.operators.balances import quant_measures, stock_measures
from stocklens.operators.joins import repartition_for_compute
from stocklens.operators.measures import (
    drop_null_keys,
    drop_nulls,
    aggregate_by_key,
    union_by_name,
)
from stocklens.operators.portions import repartition_by_key
from stocklens.operators.products import deduplicate_products
from stocklens.operators.weekly_network import STEP_COLUMNS, solve_min_cost_steps
from stocklens.plans.forecasting.demand import FORECAST_DAYS, forecast_upcoming_demand
from stocklens.sources.extract import Extract, Source, open_extract
from stocklens.sources.workspace import materialize

# Each task needs one arc per lane per week. Cap the arc count so the graph fits in task memory.
MAX_LANE_WEEKS = 2_000_000


@dataclass(frozen=True)
class DefaultCosts:
    """Fallbacks for product values missing from `planning_costs`.

    The shares are fractions of the product's highest offer price, falling back to its product master cost, then 1.
    """

    weight_kg: float = 1.0
    holding_share: float = 0.005
    shortage_share: float = 3.0


def network_replenishment_plan(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    weeks: int = 8,
    default_costs: DefaultCosts = DefaultCosts(),
) -> DataFrame:
    """Plan the purchases and transfers that meet `weeks` weeks of forecast demand at minimum cost.

    Returns one row per product and step. `week_start` and `arrival_week_start` give the step's start
    and end weeks. Its `action` is "purchase" (from a supplier offer), "transfer" (on a freight lane),
    "hold" (stock at a branch) or "shortage" (unmet demand). Stock in transit incurs both holding
    and freight costs. The `cost` column sums to the minimised objective.
    """
    tables = open_extract(spark, source)
    steps = plan_steps(
        tables, compute_weekly_balances(tables, as_of, weeks), weeks, default_costs
    )

    def to_start_date(week_col: str) -> Column:
        return date_add(lit(as_of), col(week_col) * 7).alias(f"{week_col}_start")

    return steps.select(
        "product_code",
        to_start_date("week"),
        "action",
        "supplier_id",
        "from_branch",
        "to_branch",
        to_start_date("arrival_week"),
        from_ticks("ticks").alias("quantity"),
        (from_ticks("ticks") * col("unit_cost")).alias("cost"),
    )


def compute_weekly_balances(tables: Extract, as_of: date, weeks: int) -> DataFrame:
    """Compute supply minus forecast demand, in `ticks`, per key and zero-based `week`.

    Sellable stock and in-transit transfers are available in week 0. Each purchase line arrives in
    the week of its ETA. Remaining open purchases, such as overdue ones, use the default lead time.
    """
    purchase_lines = drop_null_keys(orders.open_order_lines(tables, orders.PURCHASE))
    purchase_lines = purchase_lines.where(
        (col("eta") >= timestamp_ntz_literal(as_of)) & (orders.open_quantity() > 0)
    )
    scheduled_receipts = purchase_lines.select(
        *KEY,
        weeks_since("eta", as_of).alias("week"),
        orders.open_quantity().alias("dated"),
    )
    summary = aggregate_by_key(
        forecast_upcoming_demand(tables["invoice_lines"], as_of),
        stock_measures(tables["stock_balances"], "sales_stock"),
        quant_measures(tables, col("is_transit_to"), sales_stock=col("quantity")),
        tables["open_purchases"],
        scheduled_receipts.drop("week"),
    )

    def allocate_to_week(week: int, quantity: Column) -> Column:
        return when(col("week") == week, ticks(clamp_non_negative(quantity))).otherwise(
            0
        )

    unscheduled_quantity = coalesce_zero("purchase_quantity_po") - coalesce_zero(
        "dated"
    )
    demand = ticks(
        (coalesce_zero("forecast_quantity") * 7 / FORECAST_DAYS).cast("decimal(28,4)")
    )
    net_supply = (
        allocate_to_week(0, col("sales_stock"))
        + allocate_to_week(int(DEFAULT_LEAD_DAYS // 7), unscheduled_quantity)
        - demand
    )
    key_weeks = materialize(drop_null_keys(summary)).withColumn(
        "week", explode(sequence(lit(0), lit(weeks - 1)))
    )
    changes = union_by_name(
        key_weeks.select(*KEY, "week", net_supply.alias("ticks")),
        scheduled_receipts.where(col("week") < weeks).select(
            *KEY, "week", ticks("dated").alias("ticks")
        ),
    )
    return aggregate_by_key(repartition_by_key(changes, *KEY), key=[*KEY, "week"])


def plan_steps(
    tables: Extract,
    balances: DataFrame,
    weeks: int,
    default_costs: DefaultCosts = DefaultCosts(),
) -> DataFrame:
    """Return each product's minimum-cost steps (`STEP_COLUMNS`) for the output of `compute_weekly_balances`."""
    closing_balance = F.sum("ticks").over(Window.partitionBy(*KEY).orderBy("week"))
    products = (
        repartition_by_key(materialize(balances), "product_code")
        .withColumn("closing", closing_balance)
        .groupBy("product_code")
        .agg(
            sort_array(
                collect_list(struct("branch_code", "week", "ticks", "closing"))
            ).alias("balances"),
            (F.min("closing") < 0).alias("runs_short"),
        )
    )
    products = materialize(
        _with_offers_and_costs(products, tables, weeks, default_costs)
    )

    no_shortage_balances = products.where(~col("runs_short")).select(
        "product_code", "holding_cost", inline("balances")
    )
    hold_steps = no_shortage_balances.where(col("closing") > 0).select(
        "product_code",
        lit("hold").alias("action"),
        col("branch_code").alias("from_branch"),
        col("branch_code").alias("to_branch"),
        "week",
        (col("week") + 1).alias("arrival_week"),
        col("holding_cost").alias("unit_cost"),
        col("closing").cast("double").alias("ticks"),
    )

    lanes = _collect_cheapest_lanes(tables["freight_rates"], weeks)
    schema = StructType.fromDDL(f"product_code string, {STEP_COLUMNS}")

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                (product,) = batch.slice(row_index, 1).to_pylist()
                steps = [
                    (product["product_code"], *step)
                    for step in solve_min_cost_steps(product, lanes, weeks)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(steps, to_arrow_type(schema))
                )

    solver_steps = repartition_for_compute(
        products.where("runs_short"), "product_code"
    ).mapInArrow(solve_partition, schema)
    return solver_steps.unionByName(hold_steps, allowMissingColumns=True)


def _collect_cheapest_lanes(
    rates: DataFrame, weeks: int
) -> list[tuple[str, str, int, float]]:
    """Collect the lowest freight rate per origin, destination and lead time within the planning horizon."""
    valid_rates = rates.where(
        (col("from_branch") != col("to_branch"))
        & _is_within_horizon(weeks)
        & (col("cost_per_kg") >= 0)
    )
    min_rates = valid_rates.groupBy("from_branch", "to_branch", "lead_weeks").agg(
        F.min("cost_per_kg").cast("double")
    )
    lanes = min_rates.take(MAX_LANE_WEEKS // weeks + 1)
    if len(lanes) * weeks > MAX_LANE_WEEKS:
        raise ValueError(
            f"A plan of {weeks} weeks can have at most {MAX_LANE_WEEKS // weeks} lanes"
        )
    return sorted(map(tuple, lanes))


def _with_offers_and_costs(
    products: DataFrame, tables: Extract, weeks: int, default_costs: DefaultCosts
) -> DataFrame:
    """Add each product's cheapest `offers` per branch and lead time, its weight and its costs."""
    prices = drop_nulls(tables["supplier_prices"], "product_code", "to_branch")
    offers = (
        prices.where(_is_within_horizon(weeks) & (col("unit_price") >= 0))
        .groupBy("product_code", col("to_branch").alias("branch_code"), "lead_weeks")
        .agg(
            F.min(
                struct(
                    col("unit_price").cast("double").alias("unit_price"), "supplier_id"
                )
            ).alias("best")
        )
        .groupBy("product_code")
        .agg(
            sort_array(
                collect_list(struct("branch_code", "lead_weeks", "best.*"))
            ).alias("offers")
        )
    )
    for lookup in (
        offers,
        tables["planning_costs"],
        deduplicate_products(tables["product_master"], "unit_cost"),
    ):
        products = products.join(lookup, "product_code", "left")

    unit_value = coalesce(
        array_max("offers.unit_price"),
        when(col("unit_cost") > 0, col("unit_cost")),
        lit(1.0),
    )
    fallbacks = {
        "weight_kg": lit(default_costs.weight_kg),
        "holding_cost": unit_value * default_costs.holding_share,
        "shortage_cost": unit_value * default_costs.shortage_share,
    }
    valid_values = {
        name: when(col(name) >= 0, col(name).cast("double")) for name in fallbacks
    }
    return products.withColumns(
        {
            name: coalesce(valid_values[name], fallback)
            for name, fallback in fallbacks.items()
        }
    )


def _is_within_horizon(weeks: int) -> Column:
    return col("lead_weeks").between(0, weeks - 1)
