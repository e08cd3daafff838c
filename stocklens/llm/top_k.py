"""Exact top-k inner product search over query blocks and slabs (partitions of vectors with similar norms)."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
)

from stocklens.llm.documents import stored
from stocklens.llm.norm_buckets import NO_THRESHOLD, Vectors, find_top_k_products
from stocklens.operators.joins import lookup_join, repartition_for_compute
from stocklens.operators.measures import union_by_name
from stocklens.operators.ranking import with_row_number

# Row and component limits for a query block or vector slab. A task holds one of each in memory.
_MOST_ROWS, _MOST_COMPONENTS = 2**15, 2**22
_QUERIES_PER_BATCH = 4096
_BLOCK_PAIRS_PER_TASK = 4

_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["number", "query_id", "vec_id", "score"], pa.int64())
)

# The inner product of two vectors with norms up to this limit fits in a long.
_MAX_NORM = 3e9


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) so that products are exact. Non-finite components become null."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(x * scale)),
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    block_queries: int | None = None,
    slab_vectors: int | None = None,
) -> DataFrame:
    """Return the `k` vectors with the highest inner product for each query, or all if there are fewer.

    Both inputs must have `vec_id` and an integer array `vector`; other columns are ignored. Returns
    `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties are broken by the smaller id, and a query
    never matches a vector with its own id. Block and slab sizes do not affect the result, and default
    to the value from `choose_block_size`.

    The slab with the largest norms is searched first to get a score threshold for each query. Each
    query then searches only the slabs whose norms are large enough to reach its threshold, and
    `norm_buckets` prunes candidates within each slab.

    Rows are dropped if the id, the vector or any component is null, or if the norm exceeds 3e9.
    Vectors with fewer dimensions are zero-padded. Duplicate rows are counted separately, both as
    candidates and as queries. If either input is empty, the result is empty.
    """
    if any(size is not None and size < 1 for size in (k, block_queries, slab_vectors)):
        raise ValueError("k and the sizes of blocks and slabs must be positive")
    queries = _rank_by_norm(queries)
    vectors = _rank_by_norm(vectors)
    n_dims = union_by_name(queries, vectors).agg(F.max("width")).first()[0] or 1
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_size = choose_block_size(queries.count() * vectors.count(), n_dims, tasks)
    queries = queries.withColumn(
        "block", expr(f"(number - 1) div {block_queries or block_size}")
    )
    vectors = vectors.withColumn(
        "slab", expr(f"(number - 1) div {slab_vectors or block_size}")
    )
    initial_matches_df = stored(
        _search_slabs(
            queries.withColumns({"slab": lit(0), "threshold": lit(NO_THRESHOLD)}),
            vectors,
            k,
        )
    )

    thresholds_df = initial_matches_df.groupBy("number").agg(
        when(count("*") == k, F.min("score")).alias("threshold")
    )
    queries = lookup_join(queries, thresholds_df, "number").withColumn(
        "threshold", coalesce("threshold", lit(NO_THRESHOLD))
    )
    slab_norms_df = stored(
        vectors.filter("slab > 0").groupBy("slab").agg(F.max("length").alias("longest"))
    )
    probes_df = queries.withColumn(
        "slab", explode(sequence(lit(0), lit(slab_norms_df.count())))
    )
    # The tolerance prevents rounding errors from pruning a vector whose score equals the threshold.
    can_reach_threshold = col("length") * col("longest") * (1 + 1e-9) >= col(
        "threshold"
    )
    remaining_matches_df = _search_slabs(
        lookup_join(probes_df, slab_norms_df, "slab", "inner").filter(
            can_reach_threshold
        ),
        vectors,
        k,
    )

    rank = row_number().over(
        Window.partitionBy("number").orderBy(desc("score"), "vec_id")
    )
    return (
        union_by_name(initial_matches_df, remaining_matches_df)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def choose_block_size(n_products: int, n_dims: int, tasks: int) -> int:
    """Return the largest block and slab size that fits in memory and still gives each task several block-slab pairs.

    A vector is shuffled once per block and a query once per slab, so doubling the size halves the shuffle volume.
    """
    size_for_parallelism = max(
        isqrt(n_products // (tasks * _BLOCK_PAIRS_PER_TASK)), _QUERIES_PER_BATCH
    )
    return min(size_for_parallelism, _MOST_ROWS, max(_MOST_COMPONENTS // n_dims, 1))


def _rank_by_norm(df: DataFrame) -> DataFrame:
    """Drop invalid rows and add `length` (L2 norm), `width` (dimension) and `number` (row number by descending norm)."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    valid_df = df.withColumn("length", sqrt(squared_norm)).filter(
        col("length") <= _MAX_NORM
    )
    ranked_df = with_row_number(valid_df, "number", [desc("length"), asc("vec_id")])
    return stored(ranked_df.withColumn("width", F.size("vector")))


def _search_slabs(probes_df: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return the top-k matches for each probe: a query with a `slab` to search and a minimum score `threshold`."""

    def search_slab(queries: pa.Table, slab: pa.Table) -> pa.Table:
        if not (len(queries) and len(slab)):
            return _RESULT_SCHEMA.empty_table()
        n_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, slab)
        )
        candidates = _to_vectors(slab, n_dims)
        results = []
        for offset in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries.slice(offset, _QUERIES_PER_BATCH)
            query_indices, vec_ids, scores = find_top_k_products(
                _to_vectors(batch, n_dims), batch["threshold"].to_numpy(), candidates, k
            )
            query_keys = batch.select(["number", "vec_id"]).take(query_indices)
            results.append(
                pa.table([*query_keys.columns, vec_ids, scores], schema=_RESULT_SCHEMA)
            )
        return pa.concat_tables(results)

    group_keys = ["block", "slab"]
    probes_df = probes_df.select(
        "block", col("slab").cast("long"), "number", "vec_id", "vector", "threshold"
    )
    slab_blocks_df = stored(
        probes_df.groupBy("slab").agg(collect_set("block").alias("blocks"))
    )
    candidates_df = lookup_join(vectors, slab_blocks_df, "slab", "inner")
    candidates_df = candidates_df.select(
        explode("blocks").alias("block"), "slab", "vec_id", "vector"
    )
    cogrouped = (
        repartition_for_compute(probes_df, *group_keys)
        .groupBy(*group_keys)
        .cogroup(
            repartition_for_compute(candidates_df, *group_keys).groupBy(*group_keys)
        )
    )
    return cogrouped.applyInArrow(
        search_slab, "number long, query_id long, vec_id long, score long"
    )


def _to_vectors(table: pa.Table, n_dims: int) -> Vectors:
    matrix = np.zeros((len(table), max(n_dims, 1)), np.int64)
    value_mask = (
        np.arange(matrix.shape[1])
        < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
    return Vectors(table["vec_id"].to_numpy(), matrix)
