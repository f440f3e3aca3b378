"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from itertools import product
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from twinfold.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Dataset:
    """A directory of Parquet input tables, each exposed as a DuckDB view."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.duck = duckdb.connect()
        for name in SCHEMAS:
            self.duck.sql(f"CREATE VIEW {name} AS FROM '{path}/{name}.parquet'")

    def query(self, sql: str) -> list[tuple]:
        return self.duck.sql(sql).fetchall()

    def table(self, name: str) -> pa.Table:
        schema = arrow_table(name, []).schema
        return pq.read_table(f"{self.path}/{name}.parquet", columns=schema.names).cast(
            schema
        )


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(
    directory: Path,
    tables: Mapping[str, Iterable[Sequence]],
    on_top_of: Dataset | None = None,
) -> Dataset:
    for name in SCHEMAS:
        parts = [arrow_table(name, tables.get(name, []))]
        parts += [on_top_of.table(name)] if on_top_of else []
        pq.write_table(pa.concat_tables(parts), directory / f"{name}.parquet")
    return Dataset(str(directory))


def write_csv_file(
    path: Path, header: Sequence[str], rows: Iterable[Sequence], **dialect
) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **{"lineterminator": "\n", **dialect}).writerows(
            [header, *rows]
        )
    return str(path)


def read_csv_folder(directory: str) -> list[dict[str, str]]:
    records = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def comparable(value):
    """Normalise a value to a hashable form, rounding floats to ignore floating-point error."""
    if isinstance(value, float):
        return round(value + 1e-10, 8)
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_jobs_concurrently(
    spark: SparkSession, jobs: Iterable[Callable], data_dir: str
) -> dict[Any, Future]:
    """Collect each job's rows in a thread pool, since jobs on small inputs spend most time waiting."""
    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).collect(), job)
            for job in jobs
        }


def assert_matches_sql(
    result: DataFrame | pa.Table, dataset: Dataset, sql: str
) -> None:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    actual = dataset.duck.from_arrow(table)
    expected = dataset.duck.sql(sql)
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert bag(actual.fetchall()) == bag(expected.fetchall())


def f1_score(label_prediction_pairs: Iterable[Sequence[bool]]) -> float:
    confusion = Counter(map(tuple, label_prediction_pairs))
    numerator = 2 * confusion[True, True]
    return numerator / (numerator + confusion[True, False] + confusion[False, True])


def components(nodes: Iterable[int], edges: Iterable[Sequence[int]]) -> dict[int, int]:
    """Map each node to the smallest id in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((groups[src], groups[dst]), key=len)
        larger |= smaller
        groups.update(dict.fromkeys(smaller, larger))
    return {node: min(group) for node, group in groups.items()}


def fit_logistic_regression(
    features: Sequence[Sequence[float]], labels: Sequence[bool], l2: float
) -> np.ndarray:
    """Return the intercept and weights that minimise mean log loss plus ``l2`` times the squared weights."""
    design = np.column_stack([np.ones(len(labels)), np.array(features, dtype=float)])
    penalty = np.diag([0.0] + [2 * l2] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (predicted - np.array(labels)) / len(labels) + penalty @ weights
        )
        hessian = (
            design.T * (predicted * (1 - predicted)) @ design / len(labels) + penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def reference_alignment_distance(
    source: str, target: str, gap_open: float = 0, gap_extend: float = 1
) -> float:
    """Compute the edit distance with affine gap penalties, using Gotoh's three-matrix algorithm."""
    best, deletion, insertion = (defaultdict(lambda: math.inf) for _ in range(3))
    for i, j in product(range(len(source) + 1), range(len(target) + 1)):
        deletion[i, j] = min(deletion[i - 1, j], best[i - 1, j] + gap_open) + gap_extend
        insertion[i, j] = (
            min(insertion[i, j - 1], best[i, j - 1] + gap_open) + gap_extend
        )
        substitution = (
            best[i - 1, j - 1] + (source[i - 1 : i] != target[j - 1 : j])
            if i or j
            else 0
        )
        best[i, j] = min(substitution, deletion[i, j], insertion[i, j])
    return best[len(source), len(target)]
