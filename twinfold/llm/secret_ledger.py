"""Incremental secret scanning, deduplicated by content and rule across paths and versions.

A blob is a text identified by its SHA-256 hash. The ledger is a Parquet directory with one row per
scanned (blob, rule version) pair. It stores match offsets, never the secrets themselves. Each run
scans the pairs missing from the ledger and appends the results. Rows are self-contained, so an
interrupted or concurrent run can at worst cause a pair to be rescanned. All of the logic uses
native Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinfold.operators.skew import look_up
from twinfold.session import materialize, materialize_with_count, shuffles_released
from twinfold.sources.files import Folder

LEDGER_SCHEMA = "blob_id binary, rule_version bigint, spans array<struct<start: bigint, end: bigint>>"
MAX_BROADCAST_BLOBS = 100_000


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds leftmost, non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. A match is reported if capture group ``group`` has
    at least ``min_length`` characters. Otherwise it is discarded and the search resumes after it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so that any change triggers a rescan."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# PEM private keys, JSON web tokens, HTTP bearer tokens, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


def scan_secrets(
    versions: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Update the ledger and replace each row's ``text`` with its ``blob_id`` and ``findings``.

    Other columns, such as path and commit, identify the text's source and are preserved unless
    their names clash with the added ones. Each finding has a ``kind``, a ``start`` and an exclusive
    ``end`` in code points. Findings are sorted by start, then by rule order.

    Null text is treated as the empty blob. Duplicate rows each receive their findings, and empty
    input writes nothing. Each text is scanned in full, so time and memory scale with its length.
    """
    spark = versions.sparkSession
    rules = list(dict.fromkeys(rules))
    blob_refs = materialize(_with_blob_id(versions).drop("text", "findings"))
    _scan_new_blobs(versions, blob_refs.select("blob_id"), ledger_dir, rules)

    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kind = F.element_at(
        F.array(*(F.lit(rule.kind) for rule in rules)), rule_position.cast("int")
    )
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", rule_position, kind.alias("kind"), "end"))
    )
    findings = (
        _read_ledger(spark, ledger_dir, rules)
        .select("blob_id", "rule_version", F.inline("spans"))
        .groupBy("blob_id")
        .agg(sorted_findings.alias("found"))
        .selectExpr(
            "blob_id",
            "transform(found, f -> struct(f.kind, f.start, f.end)) AS findings",
        )
    )
    joined = look_up(blob_refs, findings, ["blob_id"])
    return joined.withColumn("findings", F.coalesce("findings", F.array()))


def mask_secrets(text: Column, rules: Sequence[SecretRule] = DEFAULT_RULES) -> Column:
    """Apply the rules in order, replacing each finding with ``[SECRET]``. Nulls are preserved."""
    for rule in rules:
        text = _evaluate_once(text, _make_masker(rule))
    return text


def _make_masker(rule: SecretRule) -> Callable[[Column], Column]:
    pattern = F.lit(rule.pattern)

    def mask_match(full_match: Column, secret: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, "[SECRET]").otherwise(
            full_match
        )

    def mask_text(text: Column) -> Column:
        matches = (
            F.regexp_extract_all(text, pattern, group) for group in (0, rule.group)
        )
        segments = F.split(text, pattern), F.zip_with(*matches, mask_match)
        joined = F.array_join(
            F.zip_with(*segments, lambda gap, match: F.concat_ws("", gap, match)), ""
        )
        return F.when(text.rlike(rule.pattern), joined).otherwise(text)

    return mask_text


def _scan_new_blobs(
    versions: DataFrame,
    blob_ids: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule],
) -> None:
    """Scan each distinct blob with the rules not yet in its ledger entries, and append the results."""
    spark = versions.sparkSession
    rule_versions = F.lit([rule.version for rule in rules])
    entries = _read_ledger(spark, ledger_dir, rules)
    scanned = entries.groupBy("blob_id").agg(
        F.collect_set("rule_version").alias("seen")
    )
    missing_rules = F.array_except(rule_versions, F.coalesce("seen", F.array())).alias(
        "unseen"
    )
    pending = (
        blob_ids.distinct()
        .join(scanned, "blob_id", "left")
        .select("blob_id", missing_rules)
    )
    with shuffles_released(spark):
        pending, n_pending = materialize_with_count(pending.filter("size(unseen) > 0"))
        if not n_pending:
            return
        texts = _with_blob_id(versions.select("text"))
        if n_pending <= MAX_BROADCAST_BLOBS:
            texts = texts.join(
                F.broadcast(pending.select("blob_id")), "blob_id", "left_semi"
            )
        blobs = texts.dropDuplicates(["blob_id"]).join(pending, "blob_id")
        _scan_blobs(blobs, rules).write.mode("append").parquet(ledger_dir)


def _with_blob_id(versions: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return versions.withColumns({"text": text, "blob_id": F.unhex(F.sha2(text, 256))})


def _read_ledger(
    spark: SparkSession, ledger_dir: str, rules: Sequence[SecretRule]
) -> DataFrame:
    if not Folder(spark, ledger_dir).holds("."):
        return spark.range(0).select(
            F.inline(F.array().cast(f"array<struct<{LEDGER_SCHEMA}>>"))
        )
    entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    return entries.filter(F.col("rule_version").isin([rule.version for rule in rules]))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows, computing end offsets as a running sum of gap and match lengths."""
    scan_results = blobs.select(
        "blob_id", F.explode(F.array(*map(_find_matches, rules))).alias("search")
    )
    matches = scan_results.filter("search IS NOT NULL").select(
        "blob_id",
        "search.rule_version",
        F.posexplode_outer("search.matches").alias("place", "m"),
    )
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("place")
    return (
        matches.withColumn(
            "end", F.sum(F.col("m.gap") + F.col("m.length")).over(running_window)
        )
        .withColumn("start", F.col("end") - F.col("m.length"))
        .groupBy("blob_id", "rule_version")
        .agg(
            F.expr(
                "sort_array(collect_list(if(m.counts, struct(start, end), NULL))) AS spans"
            )
        )
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return a struct of the rule version and its matches, or null if the blob was already scanned.

    Each match has the length of the preceding ``gap``, its own ``length``, and a ``counts`` flag
    that is true if it meets the rule's ``min_length``.
    """
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def describe_matches(full_matches: Column) -> Column:
        secrets = F.regexp_extract_all("text", pattern, rule.group)
        match_info = F.arrays_zip(
            get_lengths(
                F.slice(F.split("text", pattern), 1, F.size(full_matches))
            ).alias("gap"),
            get_lengths(full_matches).alias("length"),
            F.transform(
                secrets, lambda secret: F.length(secret) >= rule.min_length
            ).alias("counts"),
        )
        return F.when(F.size(full_matches) > 0, match_info)

    matches = _evaluate_once(F.regexp_extract_all("text", pattern, 0), describe_matches)
    scan_result = F.struct(
        F.lit(rule.version).alias("rule_version"), matches.alias("matches")
    )
    return F.when(F.array_contains("unseen", rule.version), scan_result)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), func)[0]
