"""Incrementally scan all text versions for secrets, skipping content that a rule has already scanned.

A blob is a text identified by its SHA-256. A ledger records which rule versions have scanned each blob and what they
found: offsets only, never the secrets. Each run scans the (blob, rule version) pairs missing from the ledger and joins
the findings back to all paths that reference the blob. A new version of a file therefore costs one scan, and changing
a rule reruns only that rule.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sectorpulse.llm.batches import map_batches, text_or_empty
from sectorpulse.operators.joins import broadcast_if_small
from sectorpulse.scratch import materialize
from sectorpulse.sinks.versioned import VersionedTable

PLACEHOLDER = "<redacted>"

_FINDING_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("secret_start", pa.int64()),
        ("end", pa.int64()),
        ("rule", pa.string()),
    ]
)
_LEDGER_ENTRY_SCHEMA = pa.schema(
    [
        ("blob", pa.binary()),
        ("rules", pa.list_(pa.string())),
        ("findings", pa.list_(_FINDING_TYPE)),
    ]
)


@dataclass(frozen=True)
class Rule:
    """A rule that flags capture ``group`` of ``pattern`` as a secret if it has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The pattern must behave the same in Python (ASCII mode) and in RE2, which
    prefilters the texts. A finding spans the secret. If ``with_prefix`` is set, it also spans the part of the match
    before the secret, such as the name it is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    with_prefix: bool = False

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` offsets of each finding, in code points."""
        return [(start, end) for start, _, end in self.locate(text)]

    def locate(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the ``(start, secret_start, end)`` offsets of each finding, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            secret_start, end = match.span(self.group)
            if end - secret_start >= self.min_length:
                yield (
                    match.start() if self.with_prefix else secret_start
                ), secret_start, end


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        with_prefix=True,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# The base rules plus the published formats of private keys, common service tokens, JWTs and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-[^-]+)*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule(
        "service_token",
        r"gh[opsru]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|[rs]k_live_[A-Za-z0-9]{20,}",
    ),
    Rule("web_token", r"(?:^|[^\w-])(eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,})", 1),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@<>]+)@", 1, 6),
)


@dataclass(frozen=True)
class ScanLedger:
    """A scan ledger in a shared folder, with the active rules. Each run's entries are committed atomically."""

    spark: SparkSession
    path: str
    rules: Sequence[Rule] = RULES

    def scan(
        self, versions_df: DataFrame, key: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger with each row's full ``text``, and return each row's ``key`` and ``findings``.

        ``key`` lists the columns that identify a version, such as a path and a revision. Findings have a ``kind``, a
        ``start`` and an ``end``, and are sorted by start, then by rule order. Null text is treated as empty. Every row
        is returned, including duplicates and rows with a null key.
        """
        paths_df = self.update(versions_df, key)
        findings_df = materialize(self.findings(), "findings")
        empty_findings = array().cast(findings_df.schema["findings"].dataType)
        # Both sides are plain scans, so Spark can split skewed join partitions when one blob has very many paths.
        return paths_df.join(findings_df, "blob", "left").select(
            "path.*", coalesce("findings", empty_findings).alias("findings")
        )

    def redact(
        self,
        versions_df: DataFrame,
        key: Sequence[str] = ("doc_id",),
        length: str | None = None,
    ) -> DataFrame:
        """Update the ledger as in ``scan``, and return all rows and columns with secrets replaced by a placeholder.

        If ``length`` names an existing column, it is set to the new character count for redacted rows. Rows without
        secrets, including those with null text, are unchanged.
        """
        self.update(versions_df, key)
        findings_df = broadcast_if_small(
            materialize(self.findings(secrets_only=True), "findings")
        )
        joined_df = versions_df.select(_content_hash(), struct("*").alias("row")).join(
            findings_df, "blob", "left"
        )
        row = col("row")
        text_to_redact = when(col("findings").isNotNull(), text_or_empty(row["text"]))
        redacted_df = joined_df.withColumn(
            "redacted", arrow_udf(_redact, "string")(text_to_redact, "findings")
        )
        columns = {name: row[name] for name in versions_df.columns}
        columns["text"] = coalesce("redacted", row["text"])
        if length in columns:
            columns[length] = coalesce(F.length("redacted"), row[length])
        return redacted_df.select(
            *(value.alias(name) for name, value in columns.items())
        )

    def update(self, versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Scan (blob, rule version) pairs missing from the ledger, and return each row's ``path`` and ``blob``."""
        hashed_df = versions_df.select(
            struct(*key).alias("path"),
            _content_hash(),
            text_or_empty(col("text")).alias("text"),
        )
        paths_df = materialize(hashed_df.drop("text"), "paths")
        # Deduplicate by picking one representative path per blob to read its content from.
        blobs_df = paths_df.groupBy("blob").agg(
            F.min(xxhash64("path")).alias("supplier")
        )
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        active_rules = lit([rule.version for rule in self.rules])
        pending_rules = coalesce(
            array_except(active_rules, "seen"), active_rules
        ).alias("rules")
        unscanned_df = (
            blobs_df.join(scanned_df, "blob", "left")
            .select("blob", "supplier", pending_rules)
            .where("size(rules) > 0")
        )
        pending_df = materialize(unscanned_df, "pending")
        if not pending_df.isEmpty():
            contents_df = hashed_df.select(
                "blob", xxhash64("path").alias("supplier"), "text"
            )
            scan_input_df = contents_df.join(pending_df, ["blob", "supplier"])
            self._table().merge(
                map_batches(
                    scan_input_df,
                    partial(_scan_batches, self.rules),
                    _LEDGER_ENTRY_SCHEMA,
                )
            )
        return paths_df

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the versions of the applied ``rules`` and their ``findings``."""
        return self._table().read()

    def findings(self, secrets_only: bool = False) -> DataFrame:
        """Return each ``blob`` flagged by the active rules, with its ``findings``.

        With ``secrets_only``, findings exclude any prefix and are sorted by the start offset of the secret itself.
        """
        position = array_position(
            lit([rule.version for rule in self.rules]), col("rule")
        ).cast("int")
        findings_df = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("position", position)
        )
        start = col("secret_start" if secrets_only else "start").alias("start")
        sorted_findings = sort_array(collect_set(struct(start, "position", "end")))
        kinds = lit([rule.kind for rule in self.rules])

        def resolve_kind(finding: Column) -> Column:
            kind = element_at(kinds, finding["position"])
            return struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        return (
            findings_df.where("position > 0")
            .groupBy("blob")
            .agg(transform(sorted_findings, resolve_kind).alias("findings"))
        )

    def _table(self) -> VersionedTable:
        schema = {
            field.name: field.dataType.simpleString()
            for field in from_arrow_schema(_LEDGER_ENTRY_SCHEMA)
        }
        return VersionedTable(self.spark, self.path, schema)


def _content_hash() -> Column:
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256)).alias("blob")


def _scan_batches(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        findings = [[] for _ in range(len(batch))]
        parent_indices = pc.list_parent_indices(batch["rules"])
        pending_versions = batch["rules"].flatten()
        for rule in rules:
            version = rule.version
            row_indices = parent_indices.filter(
                pc.equal(pending_versions, version)
            ).to_numpy()
            texts = (
                batch["text"]
                if len(row_indices) == len(batch)
                else batch["text"].take(row_indices)
            )
            for index in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
                findings[row_indices[index]] += [
                    (*offsets, version) for offsets in rule.locate(texts[index].as_py())
                ]
        yield [batch["blob"], batch["rules"], findings]


def _redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
    def redact_spans(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], PLACEHOLDER]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    rows = zip(texts.to_pylist(), findings.to_pylist(), strict=True)
    return pa.array(
        [spans and redact_spans(text, spans) for text, spans in rows], pa.string()
    )
