"""Per-key running aggregates that stay parallel under data skew.

A plain window sorts all rows of a key in a single task. Here, skewed keys are split into contiguous slices of roughly
equal size. A partial aggregate is computed for each slice and accumulated per key. Each slice then starts from a seed
row holding the aggregate of all preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.skew import SALT_COUNT, find_skewed_keys, with_salt_count
from feedworks.scratch import pin
from feedworks.session import shuffle_partitions

_SLICE = "_slice"
_SEED = "_seed"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows preceding or following the current row.

    ``aggregate`` must be able to merge its own partial results, like ``F.max``, ``F.min`` and ``F.sum``.
    """

    aggregate: Callable[[str], Column]
    value: Column
    over_later_rows: bool = False


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column | None = None,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each key, ordered by ``order_by`` with nulls first.

    The current row is excluded, so a key's first row gets null. ``rows`` is scanned more than once and should be
    materialised or cached.

    ``slice_by`` defines the slices of a skewed key, avoiding the extra pass, shuffle and scratch table needed for range
    partitioning. It must be non-decreasing in ``order_by``, and each slice of a key must fit in a single task.
    """
    skewed_keys = find_skewed_keys(rows, keys)
    values = {name: spec.value for name, spec in aggregates.items()}
    prepared = rows.withColumns({**values, _SLICE: F.lit(0), _SEED: F.lit(False)})
    if skewed_keys is not None:
        tagged = with_salt_count(prepared, keys, skewed_keys)
        is_skewed = F.col(SALT_COUNT) > 1
        if slice_by is None:
            sliced = _range_partition(tagged.filter(is_skewed), keys, order_by)
            prepared = tagged.filter(~is_skewed).unionByName(sliced)
        else:
            prepared = tagged.withColumn(_SLICE, F.when(is_skewed, slice_by))
            sliced = prepared.filter(is_skewed)
        prepared = prepared.unionByName(
            _compute_slice_seeds(sliced, keys, aggregates), allowMissingColumns=True
        ).drop(SALT_COUNT)
    return (
        _apply_running_windows(prepared, [*keys, _SLICE], order_by, aggregates)
        .filter(~F.col(_SEED))
        .drop(_SLICE, _SEED)
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    partitioned = rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *keys, *order_by
    )
    # Range boundaries are sampled, so materialise the result to give seed rows and data rows the same slices.
    return pin(partitioned.withColumn(_SLICE, F.spark_partition_id()))


def _compute_slice_seeds(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    agg_exprs = [spec.aggregate(name).alias(name) for name, spec in aggregates.items()]
    partials = (
        sliced.groupBy(*keys, _SLICE).agg(*agg_exprs).withColumn(_SEED, F.lit(True))
    )
    return _apply_running_windows(partials, keys, [_SLICE], aggregates)


def _apply_running_windows(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    results = {}
    for name, spec in aggregates.items():
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
        direction = F.desc if spec.over_later_rows else F.asc
        window = Window.partitionBy(*partition_by).orderBy(
            F.desc(_SEED), *map(direction, order_by)
        )
        results[name] = spec.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
    return rows.withColumns(results)
