"""Group exact duplicates so that they are compared only once.

Records with equal values in the compared fields can be grouped into a *profile*, identified by
their smallest id. Only one representative per profile is compared, so the comparison cost does not
grow with the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from twinfold.functions.pairs import ordered_pair
from twinfold.functions.quoting import identifier
from twinfold.operators.frames import with_suffix
from twinfold.operators.pairing import ROWS_PER_BAND
from twinfold.operators.skew import is_small, with_group_totals
from twinfold.session import materialize, get_shuffle_partitions

LARGE_PROFILE_SIZE = 200
MAX_MEAN_COPIES = 1.5

# Keep each pair of distinct profiles once, plus self-pairs of profiles with multiple records.
PROFILE_PAIR_CONDITION = "id_a < id_b OR (id_a = id_b AND copies_a > 1)"

# Number of record pairs that a profile pair represents.
RECORD_PAIR_COUNT_SQL = (
    "if(id_a = id_b, copies_a * (copies_a - 1) DIV 2, copies_a * copies_b)"
)


def group_exact_duplicates(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``profile_id`` and ``copies`` (the profile size) to already materialized ``records``."""
    keys = [identifier(field) for field in fields]
    aggs = {"profile_id": F.min("id"), "copies": F.expr("count(*)")}
    return materialize(with_group_totals(records, keys, "id", **aggs))


def with_profiles(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Like ``group_exact_duplicates``, but may leave small duplicate groups as singleton profiles.

    Comparing a few duplicates is cheaper than shuffling all records to find them, so only large
    groups are formed unless small ones are common. Use this only when the result does not depend
    on which duplicates are grouped.
    """
    row_hash = F.xxhash64(*map(identifier, fields))
    is_large = f"count >= {LARGE_PROFILE_SIZE}"
    observation = Observation()
    excess_copies_sql = f"sum(if({is_large}, 0, count * (count - {MAX_MEAN_COPIES}D)))"
    large_groups = materialize(
        records.groupBy(row_hash.alias("_values"))
        .count()
        .observe(
            observation,
            F.expr(f"count_if({is_large}) AS n_large"),
            F.expr(f"{excess_copies_sql} > 0 AS small_ones_abound"),
        )
        .filter(is_large)
        .select("_values")
    )
    metrics = observation.get
    if metrics["small_ones_abound"] or not is_small(metrics["n_large"]):
        return group_exact_duplicates(records, fields)
    singletons = records.selectExpr("*", "id AS profile_id", "1L AS copies")
    if not metrics["n_large"]:
        return singletons
    hot_keys = F.broadcast(large_groups)
    join_condition = row_hash == F.col("_values")
    grouped = group_exact_duplicates(
        records.join(hot_keys, join_condition, "left_semi"), fields
    )
    return singletons.join(hot_keys, join_condition, "left_anti").union(grouped)


def select_representatives(profiled: DataFrame) -> DataFrame:
    """Return one representative record per profile."""
    return profiled.filter("id = profile_id").drop("profile_id")


def profile_self_pairs(profiled: DataFrame) -> DataFrame:
    """Pair each multi-record profile with itself."""
    duplicated = select_representatives(profiled).filter("copies > 1")
    pair_cols = [
        f"{name} AS {name}_{side}" for name in ("id", "copies") for side in "ab"
    ]
    return duplicated.selectExpr("*", *pair_cols)


def expand_to_record_pairs(
    pairs: DataFrame, profiled: DataFrame, band_rows: int = ROWS_PER_BAND
) -> DataFrame:
    """Expand profile pairs into the record pairs they represent, with ``id_a < id_b``.

    ``pairs`` must have ``id_a``, ``id_b``, ``copies_a`` and ``copies_b``; other columns are kept.
    Large profiles are split into bands, so a task expands at most one tile (band pair) at a time.
    """
    extra_cols = [
        name
        for name in pairs.columns
        if name not in ("id_a", "id_b", "copies_a", "copies_b")
    ]
    pairs = materialize(pairs)
    both_singletons = "copies_a = 1 AND copies_b = 1"
    members = profiled.filter("copies > 1").selectExpr(
        "profile_id AS id",
        f"pmod(xxhash64(id), ceil(copies / {band_rows})) AS band",
        "id AS member",
    )
    n_partitions = get_shuffle_partitions(pairs.sparkSession)
    expanded = pairs.filter(f"NOT ({both_singletons})")
    for side in "ab":
        join_keys = [f"id_{side}", f"band_{side}"]
        bands = F.expr(f"explode(sequence(0L, ceil(copies_{side} / {band_rows}) - 1))")
        expanded = (
            expanded.withColumn(f"band_{side}", bands)
            .repartition(n_partitions, *join_keys)
            .join(with_suffix(members, f"_{side}"), join_keys, "left")
        )
    record_ids = [F.coalesce(f"member_{side}", f"id_{side}") for side in "ab"]
    expanded = expanded.filter("id_a <> id_b OR member_a < member_b")
    return expanded.select(*ordered_pair(*record_ids), *extra_cols).unionByName(
        pairs.filter(both_singletons).select(*ordered_pair("id_a", "id_b"), *extra_cols)
    )
