"""Best-fit bin packing of documents into training sequences, with related documents in separate bins."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from stocklens.llm.documents import stored
from stocklens.operators.joins import repartition_for_compute
from stocklens.operators.ranking import with_row_number

# Number of pieces packed together. Larger shards leave fewer partially filled bins but take longer to search.
PIECES_PER_SHARD = 4096


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    source: str | None = "source",
    cluster: str | None = "cluster_id",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents (`doc_id`, `n_tokens`) into bins of `capacity` tokens, splitting only oversized documents.

    `source` and `cluster` name columns whose values must be unique within a bin, such as the
    `component_id` of near duplicates. Pass None to disable either constraint. Pieces are sharded
    by hash, so a large source or cluster is spread across all shards. Each shard is packed with
    best-fit decreasing: each piece, longest first, goes to the fullest non-conflicting bin it fits.

    Returns one row per piece: `doc_id`, `source`, `cluster_id`, `token_start` (the offset in the
    document), `n_tokens`, `bin_id` and `bin_offset`. Other input columns are ignored.

    A null or negative length is treated as 0 and still produces a row. A null source or cluster
    never conflicts. Ids may be null or non-unique, and duplicate rows are each packed. Ties between
    equally full bins go to the one created first, so the result is independent of partitioning.
    Empty input returns an empty DataFrame.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    sizes_df = docs.select(
        "doc_id",
        (col(source) if source else lit(None).cast("string")).alias("source"),
        (col(cluster) if cluster else lit(None).cast("long")).alias("cluster_id"),
        greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens"),
    )
    token_starts = sequence(
        lit(0), greatest(col("n_tokens") - 1, lit(0)), lit(capacity)
    )
    pieces_df = stored(
        sizes_df.withColumn("token_start", explode(token_starts)).withColumn(
            "n_tokens", least(col("n_tokens") - col("token_start"), lit(capacity))
        )
    )
    numbered_df = with_row_number(
        pieces_df,
        "number",
        [xxhash64(*pieces_df.columns), *map(col, pieces_df.columns)],
    )
    sharded_df = numbered_df.withColumn(
        "shard", expr(f"(number - 1) div {shard_pieces}")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("n_tokens", "descending"), ("number", "ascending")])
        assignments = _pack_best_fit(
            shard["n_tokens"].to_pylist(),
            _bits(shard["source"]),
            _bits(shard["cluster_id"]),
            capacity,
        )
        bin_indices, bin_offsets = map(pa.array, zip(*assignments))
        bin_ids = pc.add(pc.multiply(shard["shard"], shard_pieces), bin_indices)
        return shard.append_column("bin_id", bin_ids).append_column(
            "bin_offset", bin_offsets
        )

    schema = f"{sharded_df.schema.toNullable().toDDL()}, bin_id long, bin_offset long"
    packed_df = (
        repartition_for_compute(sharded_df, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed_df.select(
        "doc_id",
        "source",
        "cluster_id",
        "token_start",
        "n_tokens",
        "bin_id",
        "bin_offset",
    )


@dataclass(slots=True)
class _Bin:
    sources: int = 0
    clusters: int = 0


def _bits(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and nulls as 0."""
    indices = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if index is None else 1 << index for index in indices]


def _pack_best_fit(
    sizes: Iterable[int],
    source_masks: Iterable[int],
    cluster_masks: Iterable[int],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Assign each piece to the best-fitting non-conflicting bin, yielding (bin index, offset in bin)."""
    bins: list[_Bin] = []
    bins_by_residual: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        for candidate_idx in range(
            bisect_left(bins_by_residual, (size, 0)), len(bins_by_residual)
        ):
            residual, bin_idx = bins_by_residual[candidate_idx]
            if not (
                bins[bin_idx].sources & source_mask
                or bins[bin_idx].clusters & cluster_mask
            ):
                del bins_by_residual[candidate_idx]
                break
        else:
            residual, bin_idx = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_idx].sources |= source_mask
        bins[bin_idx].clusters |= cluster_mask
        insort(bins_by_residual, (residual - size, bin_idx))
        yield bin_idx, capacity - residual
