"""Input tables for the built-in jobs, read from ``<data_dir>/<name>.parquet`` (file or folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOOKUPS = ("ptype", "pjournal", "pjournalfull", "pbooktitle", "pbooktitlefull")
LOOKUP_SCHEMA = "id bigint, name string"

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "listings": (
        "row_no bigint, id bigint, source_name string, site_name string, address string, "
        "zip string, phone string, notes string"
    ),
    "listing_feed": "line_no bigint, source_name string, sent_at timestamp, csv_line string",
    "listing_labels": (
        "label_no bigint, id_a bigint, id_b bigint, answer string, labelled_at timestamp"
    ),
    "manual_clusters": "id bigint, true_id string",
    "script_listings": (
        "row_no bigint, id bigint, source_name string, site_name string, address string, "
        "zip string, phone string"
    ),
    "script_labels": "label_no bigint, script_id bigint, listing_id bigint, answer string",
    "publications": (
        "pauthor string, peditor string, ptitle string, pyear int, paddress string, "
        "ppublisher string, pseries string, pid bigint, pkey string, ptype_id bigint, "
        "pjournal_id bigint, pbooktitle_id bigint, pjournalfull_id bigint, pbooktitlefull_id bigint"
    ),
    "publication_pairs": (
        "pair_no bigint, list_name string, key1 string, key2 string, label boolean"
    ),
    **dict.fromkeys(LOOKUPS, LOOKUP_SCHEMA),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small scan that has fewer files than the cluster has cores.

    A Parquet row group is read by a single task, which would otherwise also run all downstream
    per-row work. An input with enough splits or files for every core is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > n_cores or len(df.inputFiles()) >= n_cores:
        return df
    return df.repartition(n_cores, unique_column)
