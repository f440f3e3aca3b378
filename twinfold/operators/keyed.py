"""Map and reduce over a DataFrame with user-defined Python functions.

Spark does the partitioning, sorting and shuffling. Rows reach Python in Arrow batches, and each
group is passed as an iterator, so it never has to fit in memory. Prefer built-in expressions
wherever they can express the same logic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice, repeat, starmap
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from twinfold.functions.quoting import identifier
from twinfold.operators.ordering import split_into_overlapping_runs
from twinfold.operators.skew import broadcast_heavy_keys, find_hot_keys
from twinfold.session import materialize

BATCH_ROWS = 10_000
MAX_GROUP_ROWS = 50_000
MAX_KEYS_IN_MEMORY = 200_000

Rows = Iterable[Sequence[Any]]


def flat_map(rows: DataFrame, func: Callable[..., Rows], schema: str) -> DataFrame:
    """Call ``func`` with the columns of each row; it returns or yields rows of ``schema``."""
    return _map_partitions(
        rows, lambda partition: chain.from_iterable(starmap(func, partition)), schema
    )


def register_flat_map(
    spark: SparkSession, name: str, func: Callable[..., Rows], schema: str
) -> UserDefinedTableFunction:
    """Register a ``flat_map`` function as a UDTF, so that queries can keep the input columns.

    In SQL, write ``FROM t, LATERAL name(t.a, t.b)``. The returned UDTF works with ``lateralJoin``.
    """

    class FlatMap:
        def eval(self, *values: Any) -> Iterator[tuple]:
            yield from map(tuple, func(*values))

    return_type = StructType.fromDDL(schema)
    return spark.udtf.register(
        name, F.udtf(FlatMap, returnType=return_type, useArrow=False)
    )


def group_reduce(
    rows: DataFrame,
    key: str,
    func: Callable[[Any, Iterator[dict[str, Any]]], Rows],
    schema: str,
    order: str | None = None,
    neighbours_only: bool = False,
    group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Call ``func`` with each key and its rows, as dictionaries, sorted ascending by ``order``.

    By default, all rows of a key stream through one task. Set ``neighbours_only`` if ``func`` only
    compares each row with the previous one. Keys with more than ``group_rows`` rows are then split
    into runs that overlap by one row, and single-row keys are dropped before reaching Python.
    """
    if neighbours_only and order is None:
        raise ValueError("Rows have neighbours only if an order column is given.")
    columns = rows.columns
    sort_cols = [key, order] if order else [key]
    get_group_key = itemgetter(columns.index(key), len(columns))

    def reduce_groups(partition: Iterator[tuple]) -> Rows:
        for (key_value, _), group in groupby(partition, get_group_key):
            yield from func(key_value, (dict(zip(columns, row)) for row in group))

    runs = rows.withColumn("_run", F.expr("0L"))
    hot_keys = (
        find_hot_keys(rows, F.xxhash64(key), limit=group_rows)
        if neighbours_only
        else None
    )
    if hot_keys is not None:
        is_hot_key = F.xxhash64(key) == F.col("_key_hash")
        hot_rows = rows.join(hot_keys, is_hot_key, "left_semi").select(
            F.struct("*").alias("row")
        )
        hot_runs = split_into_overlapping_runs(
            hot_rows, [f"row.{name}" for name in sort_cols], 1, group_rows
        )
        runs = runs.join(hot_keys, is_hot_key, "left_anti").union(
            hot_runs.select("row.*", "run")
        )
    runs = runs.repartition(key, "_run")
    if neighbours_only:
        run_size = F.count("*").over(Window.partitionBy(key, "_run"))
        runs = runs.withColumn("_size", run_size).where("_size > 1").drop("_size")
    grouped = runs.sortWithinPartitions(key, "_run", *sort_cols[1:])
    return _map_partitions(grouped, reduce_groups, schema)


def map_reduce(
    rows: DataFrame,
    mapper: Callable[..., Rows],
    mapped_schema: str,
    reducer: Callable[[Any, Iterator[Any]], Rows],
    schema: str,
    num_reducers: int | None = None,
    merge: Mapping[str, Callable[[str], Column]] | None = None,
    group_rows: int = MAX_GROUP_ROWS,
    whole_values: bool = False,
) -> DataFrame:
    """Map each row to (key, value) rows, and reduce each key with all its values.

    Duplicate values of a key are shuffled once, with their count, and reach the reducer
    consecutively. Values are otherwise unordered.

    Without ``merge``, all values of a key stream through one task. With it, keys with more than
    ``group_rows`` values are salted across several reducers. The partial results are then merged
    with the given aggregate per column, such as ``{"total": F.sum}``, grouped by the remaining
    columns. Set ``whole_values`` if all occurrences of a value must reach the same reducer, for
    example to count distinct values.
    """
    by_key_value = (
        flat_map(rows, mapper, mapped_schema)
        .toDF("key", "value")
        .groupBy("key", "value")
    )
    if merge:
        salted = _salt_large_keys(
            materialize(by_key_value.count(), as_table=True), group_rows, whole_values
        )
    else:
        salted = by_key_value.count().selectExpr("key", "0L AS share", "value", "count")

    def reduce_groups(partition: Iterator[tuple]) -> Rows:
        for (key, _), group in groupby(partition, itemgetter(0, 1)):
            repeated_values = starmap(repeat, map(itemgetter(2, 3), group))
            yield from reducer(key, chain.from_iterable(repeated_values))

    partition_args = [num_reducers] if num_reducers else []
    grouped = salted.repartition(*partition_args, "key", "share").sortWithinPartitions(
        "key", "share"
    )
    reduced = _map_partitions(grouped, reduce_groups, schema)
    if not merge:
        return reduced
    merged = reduced.groupBy(
        *(name for name in reduced.columns if name not in merge)
    ).agg(*(aggregate(name).alias(name) for name, aggregate in merge.items()))
    return merged.select(*reduced.columns)


def _salt_large_keys(
    value_counts: DataFrame, group_rows: int, whole_values: bool
) -> DataFrame:
    """Spread each hot key's value counts over salt buckets (``share``) according to its size."""
    bucket_counts = value_counts.groupBy(F.xxhash64("key").alias("_key_hash")).agg(
        F.expr(f"ceil(sum(count) / {group_rows}) AS _slices")
    )
    hot_keys, _ = broadcast_heavy_keys(bucket_counts.where("_slices > 1"), "_slices")
    if hot_keys is None:
        return value_counts.selectExpr("key", "0L AS share", "value", "count")
    n_parts_sql = (
        "1L"
        if whole_values
        else f"least(ceil(count / {group_rows}), coalesce(_slices, 1))"
    )
    return (
        value_counts.join(hot_keys, F.expr("xxhash64(key) = _key_hash"), "left")
        .withColumn("part", F.expr(f"explode(sequence(0L, {n_parts_sql} - 1))"))
        .selectExpr(
            "key",
            "pmod(hash(value) + part, coalesce(_slices, 1)) AS share",
            "value",
            f"(count + part) DIV {n_parts_sql} AS count",
        )
    )


def reduce_by_key(
    pairs: DataFrame,
    combine: Callable[[Any, Any], Any] | Mapping[str, Column],
    max_keys_in_memory: int = MAX_KEYS_IN_MEMORY,
) -> DataFrame:
    """Combine the values of each key, using the first column as the key.

    Prefer passing ``combine`` as a mapping of names to aggregate columns, which run in the JVM. For
    custom logic, pass an associative, commutative function over the values of the second column;
    it receives structs as dictionaries. Both forms do a map-side combine, so a hot key is shuffled
    about once per task.
    """
    key = identifier(pairs.columns[0])
    if isinstance(combine, Mapping):
        return pairs.groupBy(key).agg(
            *(aggregate.alias(name) for name, aggregate in combine.items())
        )

    def combine_map_side(partition: Iterator[tuple]) -> Rows:
        acc: dict[Any, Any] = {}
        for group_key, value in partition:
            acc[group_key] = (
                combine(acc[group_key], value) if group_key in acc else value
            )
            if len(acc) >= max_keys_in_memory:
                yield from acc.items()
                acc = {}
        yield from acc.items()

    def reduce_sorted(partition: Iterator[tuple]) -> Rows:
        for group_key, group in groupby(partition, itemgetter(0)):
            _, acc = next(group)
            for _, value in group:
                acc = combine(acc, value)
            yield group_key, acc

    partial = _map_partitions(pairs, combine_map_side, pairs.schema)
    grouped = partial.repartition(key).sortWithinPartitions(key)
    return _map_partitions(grouped, reduce_sorted, pairs.schema)


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Rows], schema: str | StructType
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, one Arrow batch at a time."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (zip(*map(_to_python_list, batch.columns)) for batch in batches)
        output = iter(func(chain.from_iterable(tuples)))
        while chunk := list(islice(output, BATCH_ROWS)):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return rows.mapInArrow(process_batches, spark_schema)


def _to_python_list(column: pa.Array) -> list:
    """Convert to a list, via NumPy where possible, as ``to_pylist`` creates a scalar per value."""
    dtype = column.type
    is_string = pa.types.is_string(dtype) or pa.types.is_large_string(dtype)
    is_numeric = pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
    if is_string or is_numeric and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
