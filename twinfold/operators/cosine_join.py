"""All-pairs TF-IDF cosine similarity join with prefix filtering.

The tokens of each unit vector are sorted by ascending document frequency. The cosine of two vectors
is at most the product of their suffix norms from the first shared token onward. Each record is
therefore indexed only under tokens whose suffix norm reaches the threshold, which prunes frequent
tokens without missing any pairs (Anastasiu and Karypis, "L2AP", ICDE 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.text import tokens
from twinfold.operators.copies import (
    PROFILE_PAIR_CONDITION,
    expand_to_record_pairs,
    select_representatives,
    with_profiles,
)
from twinfold.operators.frames import with_column_evaluated_once
from twinfold.operators.pairing import FIRST_SHARED_KEY_CONDITION, pairs_within_blocks
from twinfold.operators.skew import with_group_totals
from twinfold.session import materialize, materialize_with_count

_ROUNDING_MARGIN = 1e-8


def tfidf_cosine_pairs(records: DataFrame, field: str, threshold: float) -> DataFrame:
    """Return pairs ``id_a < id_b`` whose ``cosine``, to 9 decimals, is at least ``threshold``."""
    if threshold <= 0:
        raise ValueError("The threshold must be positive.")
    token_bags, n_records = materialize_with_count(
        records.select("id", F.sort_array(tokens(field)).alias("bag")).dropna()
    )
    profiled = with_profiles(token_bags, ["bag"])
    min_cosine = threshold - _ROUNDING_MARGIN
    entries = _build_vector_entries(select_representatives(profiled), n_records)
    entries = materialize(entries.filter(f"remaining >= {min_cosine}D"))
    norm_filter = f"remaining_a * remaining_b >= {min_cosine}D"
    candidates = pairs_within_blocks(
        entries,
        ["token"],
        f"({PROFILE_PAIR_CONDITION}) AND {norm_filter} AND {FIRST_SHARED_KEY_CONDITION}",
    )
    products_sql = (
        "map_values(map_zip_with(rest_a, rest_b, (token, a, b) -> coalesce(a * b, 0)))"
    )
    cosine = F.expr(
        f"aggregate({products_sql}, 0D, (total, product) -> total + product)"
    )
    similar_pairs = with_column_evaluated_once(candidates, "cosine", cosine).filter(
        f"cosine >= {min_cosine}D AND round(cosine, 9) >= {threshold}D"
    )
    return expand_to_record_pairs(
        similar_pairs.select("id_a", "id_b", "copies_a", "copies_b", "cosine"), profiled
    )


def _build_vector_entries(token_bags: DataFrame, n_records: int) -> DataFrame:
    """Return one row per vector and token, with its prefix tokens, suffix vector and suffix norm."""
    term_counts = (
        token_bags.selectExpr("id", "copies", "explode(bag) AS token")
        .groupBy("id", "copies", "token")
        .count()
    )
    base_window = "PARTITION BY id ORDER BY holders, token ROWS BETWEEN"
    full_window = f"{base_window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    prefix_window = f"{base_window} UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        with_group_totals(term_counts, ["token"], "id", holders=F.sum("copies"))
        .filter(f"holders < {n_records}")
        .withColumn("weight", F.expr(f"count * ln({n_records} / holders)"))
        .selectExpr(
            "id",
            "copies",
            "token",
            f"sum(weight * weight) OVER ({full_window}) AS total",
            f"collect_list(struct(token, weight)) OVER ({full_window}) AS terms",
            f"coalesce(sum(weight * weight) OVER ({prefix_window}), 0) AS passed",
            f"int(count(*) OVER ({prefix_window})) AS place",
        )
        .selectExpr(
            "id",
            "copies",
            "token",
            "sqrt(greatest(1 - passed / total, 0)) AS remaining",
            "slice(terms.token, 1, place) AS smaller_keys",
            "transform_values(map_from_entries(slice(terms, place + 1, size(terms))), "
            "(token, weight) -> weight / sqrt(total)) AS rest",
        )
    )
