"""Readers for a bibliography export: a directory of CSV shards, JSON lookups and CSV pair lists.

::

    publications-*.csv      entries, in the 14 columns of the ``publications`` table
    ptype.json              column-oriented JSON
    pjournal.json, ...      the other four lookups, as arrays of objects
    train.csv               key1, key2, label
    validation.csv, ...     key1, key2

Each ``.csv`` may be a file or a directory of files. A lookup's key is ``id`` or ``<lookup>_id``.
The shard pattern, pair list file names and lookup keys are all configurable.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.functions.quoting import identifier
from twinfold.session import materialize
from twinfold.sources.csv_files import read_csv, require_columns, spread_files
from twinfold.sources.files import Folder
from twinfold.sources.json_files import read_json_columns, read_json_records
from twinfold.sources.tables import LOOKUPS, SCHEMAS

SHARD_PATTERN = "publications-*.csv"
COLUMN_ORIENTED_LOOKUPS = ("ptype",)
PAIR_LISTS = {"train": "train.csv", "validation": "validation.csv", "test": "test.csv"}
DEFAULT_LOOKUP_KEYS: Mapping[str, str] = {}


def read_shards(
    spark: SparkSession,
    export_dir: str,
    pattern: str = SHARD_PATTERN,
    pair_lists: Mapping[str, str] = PAIR_LISTS,
    multi_line: bool = True,
) -> DataFrame:
    """Read all files matching ``pattern``, excluding the pair lists, into one typed DataFrame.

    A header or value that does not match the schema fails the job.
    """
    folder = Folder(spark, export_dir)
    pair_list_paths = {
        path for file in pair_lists.values() for path in folder.matching(file)
    }
    shards = [path for path in folder.matching(pattern) if path not in pair_list_paths]
    if not shards:
        raise FileNotFoundError(
            f"The export in {export_dir} has no shard like {pattern}."
        )
    return spread_files(
        read_csv(spark, shards, SCHEMAS["publications"], multi_line), multi_line
    )


def read_lookup_files(
    spark: SparkSession, export_dir: str, keys: Mapping[str, str] = DEFAULT_LOOKUP_KEYS
) -> dict[str, DataFrame]:
    """Read each lookup as a DataFrame of ``id`` and ``name``. A missing id fails the job.

    ``keys`` overrides the key column for lookups that use neither ``id`` nor ``<lookup>_id``.
    """

    def read_lookup(name: str) -> DataFrame:
        key_cols = [keys[name]] if name in keys else ["id", f"{name}_id"]
        schema = ", ".join(
            [*(f"{identifier(key)} bigint" for key in key_cols), "name string"]
        )
        reader = (
            read_json_columns if name in COLUMN_ORIENTED_LOOKUPS else read_json_records
        )
        df = reader(spark, _require_file(spark, export_dir, f"{name}.json"), schema)
        no_id_error = F.raise_error(
            f"An entry of {name}.json has no {' or '.join(key_cols)}."
        )
        return df.select(
            F.coalesce(*map(identifier, key_cols), no_id_error).alias("id"), "name"
        )

    return {name: read_lookup(name) for name in LOOKUPS}


def read_pair_lists(
    spark: SparkSession,
    export_dir: str,
    files: Mapping[str, str] = PAIR_LISTS,
    multi_line: bool = True,
) -> DataFrame:
    """Read and union the pair lists into one DataFrame with the ``publication_pairs`` schema.

    ``files`` maps list names to file names. A missing ``label`` column is filled with nulls, and a
    missing ``pair_no`` column with ids that increase monotonically in row order.
    """

    def read_pair_list(name: str, file: str) -> DataFrame:
        df = read_csv(
            spark, _require_file(spark, export_dir, file), multi_line=multi_line
        )
        require_columns(df, file, ["key1", "key2"])
        pair_no_expr = "pair_no" if "pair_no" in df.columns else "null"
        label_expr = "label" if "label" in df.columns else "null"
        return df.withColumn("list_name", F.lit(name)).selectExpr(
            f"bigint({pair_no_expr}) AS pair_no",
            "list_name",
            "key1",
            "key2",
            f"boolean({label_expr}) AS label",
        )

    pairs_df = reduce(
        DataFrame.union, (read_pair_list(*entry) for entry in files.items())
    )
    pair_no = F.coalesce("pair_no", F.monotonically_increasing_id())
    return materialize(
        spread_files(pairs_df.withColumn("pair_no", pair_no), multi_line)
    )


def _require_file(spark: SparkSession, export_dir: str, file: str) -> str:
    if not Folder(spark, export_dir).holds(file):
        raise FileNotFoundError(f"The export in {export_dir} has no {file}.")
    return f"{export_dir}/{file}"
