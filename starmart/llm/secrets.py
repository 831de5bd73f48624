"""Incremental secret detection and redaction, with a ledger that avoids rescanning a text with the same rule.

Each version of a text is a blob, identified by the SHA-256 of its content. The ledger records the rule versions
applied to each blob and the match offsets, but never the secrets themselves. Implemented entirely in Spark SQL.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.spans import replace_document_spans
from starmart.llm.tasks import text_or_empty
from starmart.operators.joins import lookup_join
from starmart.storage import files
from starmart.storage.scratch import new_scratch_path, scratch_table, written

REDACTION = "[REDACTED]"
LEDGER_SCHEMA = """
    blob binary,
    rule_versions array<string>,
    findings array<struct<
        start: long, end: long, kind: string, first_byte: long, end_byte: long, rule_version: string, match_start: long
    >>
"""


@dataclass(frozen=True)
class Rule:
    """A rule that finds leftmost, non-overlapping matches of a Java regex, which must not match the empty string.

    `secret_group` captures the secret and must end the match. Secrets shorter than `min_length` are dropped.
    Every match must contain one of the `cues`, which act as a prefilter: texts without any skip the regex.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1
    cues: tuple[str, ...] = ("",)

    @property
    def version(self) -> str:
        """A fingerprint of the rule and the ledger schema, so that changing either triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr((astuple(self), LEDGER_SCHEMA.split())).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, secret_group=2, min_length=6, cues=(":", "=")),
    Rule("access", r"AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Standard formats: PEM private keys, JSON web tokens, bearer tokens and passwords in URLs.
PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{11,31}-----"
FORMAT_RULES = (
    Rule("private_key", PRIVATE_KEY_PATTERN, cues=("-----BEGIN ",)),
    Rule(
        "jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", cues=(".eyJ",)
    ),
    Rule(
        "bearer",
        r"Authorization: Bearer ([\w.~+/=-]+)",
        secret_group=1,
        min_length=16,
        cues=("Bearer ",),
    ),
    Rule(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        secret_group=1,
        min_length=4,
        cues=("://",),
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_versions(
    versions: DataFrame,
    id_cols: Sequence[str] = ("doc_id",),
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan `text` for secrets and return each row's `id_cols` (e.g. file name and revision) and `findings`.

    A finding has a `kind`, the secret's `start` and exclusive `end` in code points, and its UTF-8 byte offsets
    `first_byte` and `end_byte`. The full match, such as an assignment including its name, begins at `match_start`.
    Findings are sorted by start, then by rule order. Only (blob, rule version) pairs missing from the ledger are
    scanned. If `ledger_dir` is omitted, a new ledger is created.

    Null or empty text has no findings. Null and duplicate ids are preserved, empty input gives empty output, and
    all other columns are dropped.
    """
    blob_findings = _update_ledger(versions, id_cols, ledger_dir, rules)
    hashed_versions = versions.select(
        F.struct(*id_cols).alias("path"), _blob_hash().alias("blob")
    )
    findings = F.coalesce(
        "findings", F.array().cast(blob_findings.schema["findings"].dataType)
    )
    return lookup_join(hashed_versions, blob_findings, "blob", "left").select(
        "path.*", findings.alias("findings")
    )


def redact(
    docs: DataFrame, ledger_dir: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Replace every secret in `text` with `REDACTION`, merging overlapping secrets into one replacement.

    All rows and all other columns are preserved, regardless of column names. Null and clean texts are unchanged.
    """
    blob_findings = _update_ledger(docs, ["doc_id"], ledger_dir, rules)
    return replace_document_spans(
        docs, _blob_hash(), blob_findings.toDF("key", "spans"), REDACTION
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger as one row per blob and scan, skipping incomplete scans."""
    markers = files.glob_paths(spark, posixpath.join(ledger_dir, "scan-*", "_SUCCESS"))
    return spark.read.schema(LEDGER_SCHEMA).parquet(*map(posixpath.dirname, markers))


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _update_ledger(
    versions: DataFrame,
    id_cols: Sequence[str],
    ledger_dir: str | None,
    rules: Sequence[Rule],
) -> DataFrame:
    """Scan and record new (blob, rule version) pairs, then return each `blob` with `findings` for these rules."""
    spark = versions.sparkSession
    ledger_dir = ledger_dir or new_scratch_path(spark, "secret-ledger")
    rule_versions = F.lit([rule.version for rule in rules])
    copies = versions.select(
        _blob_hash().alias("blob"),
        F.xxhash64(*id_cols).alias("copy"),
        text_or_empty().alias("text"),
    )

    # Read each blob from just one of its copies to avoid a hot key when joining back to the texts.
    seen = (
        read_ledger(spark, ledger_dir)
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
    )
    blobs = (
        copies.groupBy("blob")
        .agg(F.min("copy").alias("copy"))
        .join(seen, "blob", "left")
    )
    unseen = F.coalesce(F.array_except(rule_versions, "seen"), rule_versions).alias(
        "rule_versions"
    )
    with scratch_table(
        blobs.select("blob", "copy", unseen).filter(F.size("rule_versions") > 0)
    ) as pending:
        if not pending.isEmpty():
            new_findings = _scan(lookup_join(copies, pending, ["blob", "copy"]), rules)
            entries = pending.join(new_findings, "blob", "left").select(
                "blob", "rule_versions", "findings"
            )
            written(entries, posixpath.join(ledger_dir, f"scan-{uuid.uuid4().hex}"))

    findings = read_ledger(spark, ledger_dir).select(
        "blob", F.explode("findings").alias("finding")
    )
    ranked = findings.withColumn(
        "rank", F.array_position(rule_versions, F.col("finding.rule_version"))
    ).filter("rank > 0")
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("finding.start", "rank", "finding"))
    )
    return ranked.groupBy("blob").agg(sorted_findings["finding"].alias("findings"))


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return findings per blob. Spark does not expose match offsets, so use running sums of gap and match lengths."""
    hits = blobs.select(
        "blob", "text", F.inline(F.array(*map(_match_rule, rules)))
    ).filter(F.size("matches") > 0)
    parts = F.arrays_zip(
        F.split("text", F.col("pattern")).alias("gap"),
        F.col("matches").alias("match"),
        F.regexp_extract_all("text", F.col("pattern"), F.col("secret_group")).alias(
            "secret"
        ),
    )
    matches = hits.select(
        "blob",
        "kind",
        "rule_version",
        "min_length",
        F.posexplode(parts).alias("number", "part"),
    )
    lengths = matches.filter("part.match IS NOT NULL").selectExpr(
        "blob",
        "kind",
        "rule_version",
        "number",
        "length(part.match) AS match_length",
        "length(part.secret) AS secret_length",
        "length(part.gap) + length(part.match) AS advance",
        "octet_length(part.gap) + octet_length(part.match) AS byte_advance",
        "octet_length(part.secret) AS secret_bytes",
        "length(part.secret) >= min_length AS is_long_enough",
    )
    running_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end_offsets = {
        "end": F.sum("advance").over(running_window),
        "end_byte": F.sum("byte_advance").over(running_window),
    }
    start = F.col("end") - F.col("secret_length")
    first_byte = F.col("end_byte") - F.col("secret_bytes")
    secret_fields = (
        start.alias("start"),
        "end",
        "kind",
        first_byte.alias("first_byte"),
        "end_byte",
    )
    finding = F.struct(
        *secret_fields,
        "rule_version",
        (F.col("end") - F.col("match_length")).alias("match_start"),
    )
    with_offsets = lengths.distinct().withColumns(end_offsets).filter("is_long_enough")
    return with_offsets.groupBy("blob").agg(F.collect_list(finding).alias("findings"))


def _match_rule(rule: Rule) -> Column:
    """Build a struct of the rule and its matches. Skip blobs that have no cue or that this version already scanned."""
    is_unseen = F.array_contains("rule_versions", rule.version)
    has_cue = reduce(or_, [F.col("text").contains(cue) for cue in rule.cues])
    fields = vars(rule) | {"rule_version": rule.version}
    return F.struct(
        *[F.lit(value).alias(name) for name, value in fields.items() if name != "cues"],
        F.when(
            is_unseen & has_cue, F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        ).alias("matches"),
    )
