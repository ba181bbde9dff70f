"""Find credentials in documents, scanning each distinct text once per rule version.

Every version of every document is addressed by the SHA-256 of its text.  A ledger on
shared storage lists the (text, rule version) pairs already scanned and what was found.
A run scans only texts the ledger lacks, appends them, and joins the findings back to
every document that holds the text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.llm.matches import match_lengths, with_positions
from cotally.llm.storage import corpus, new_folder, released_shuffles, stored

#: Change this with the rules; texts are then scanned again.
RULE_VERSION = "2"

#: Copies of a finding's row, so that documents sharing one text spread over as many tasks.
SALTS = 16


class SecretRule(NamedTuple):
    """A kind of secret: its pattern, and the group that must have ``at_least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


#: In order; the first three are counted on their own.  A run of hex digits or capitals is
#: matched as a whole, so asking for its length in the pattern finds the same spans.  Only
#: single characters are repeated: a repeated group needs stack space for every round.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"),
)
COUNTED = ("assign", "access", "hex")

LEDGER_SCHEMA = (
    "blob string, rule_version string, "
    "spans array<struct<start_at: bigint, kind_no: int, end_at: bigint>>"
)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger table; empty when the folder does not exist yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_new_texts(versions: DataFrame, ledger_folder: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Scan the texts that the ledger lacks under this rule version and append them.

    ``versions`` has ``doc_id`` and ``text``.  Returns ``doc_id, blob``, one row per input row.
    """
    spark = versions.sparkSession
    blobs = stored(versions.select("doc_id", F.sha2("text", 256).alias("blob")), "secret-blobs")
    known = read_ledger(spark, ledger_folder).where(F.col("rule_version") == rule_version)
    unseen = (
        blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(known, "blob", "left_anti")
    )
    # One document stands for each text; a repeated doc_id may bring several texts along.
    texts = versions.join(unseen.hint("shuffle_hash"), "doc_id").where(F.sha2("text", 256) == F.col("blob"))
    found = texts.select(
        "blob",
        F.array_compact(
            F.array(
                *[
                    F.when(
                        F.col("text").rlike(rule.pattern),
                        F.struct(
                            F.lit(i).alias("kind_no"),
                            match_lengths(F.col("text"), rule.pattern, rule.group).alias("lengths"),
                        ),
                    )
                    for i, rule in enumerate(SECRET_RULES)
                ]
            )
        ).alias("kinds"),
    )
    found = stored(found, "secret-matches")
    spans = with_positions(
        found.select("blob", F.explode("kinds").alias("k")).select(
            "blob", F.col("k.kind_no").alias("kind_no"), F.col("k.lengths").alias("lengths")
        ),
        ["blob", "kind_no"],
    )
    at_least = F.array(*[F.lit(rule.at_least) for rule in SECRET_RULES])
    by_blob = (
        spans.where(F.col("part") >= F.get(at_least, F.col("kind_no")))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("start_at", "kind_no", "end_at"))).alias("spans"))
    )
    none = F.array().cast("array<struct<start_at: bigint, kind_no: int, end_at: bigint>>")
    with released_shuffles(spark):
        found.select("blob").distinct().join(by_blob, "blob", "left").select(
            "blob", F.lit(rule_version).alias("rule_version"), F.coalesce("spans", none).alias("spans")
        ).write.mode("append").parquet(ledger_folder)
    return blobs


def scan_secrets(docs: DataFrame, ledger_folder: str | None = None) -> DataFrame:
    """One row per document with the secrets found in its text.

    ``ledger_folder`` keeps what was scanned for later runs; by default a new ledger serves
    this run alone.  Result: ``doc_id``, ``n_assign, n_access, n_hex``, ``base_sha256`` (of
    the spans of these three kinds) and ``spans``, all as ``kind:start:end`` by start, then
    kind, in characters with the end exclusive.  A null or empty text has none.
    """
    spark = docs.sparkSession
    folder = ledger_folder or new_folder(spark, "secret-ledger")
    blobs = scan_new_texts(corpus(docs), folder)
    # The ledger may hold a pair twice after an interrupted append; both rows say the same.
    hits = (
        read_ledger(spark, folder)
        .where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
        .dropDuplicates(["blob"])
        .select("blob", "spans", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    joined = blobs.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(
        hits, ["blob", "salt"], "left"
    )
    kinds = F.array(*[F.lit(rule.kind) for rule in SECRET_RULES])

    def said(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start_at"], s["end_at"])), ","
        )

    def of_kind(number: int):
        return F.filter("spans", lambda s: s["kind_no"] == number)

    spans = F.coalesce("spans", F.array().cast("array<struct<start_at: bigint, kind_no: int, end_at: bigint>>"))
    return joined.withColumn("spans", spans).select(
        "doc_id",
        *[
            F.size(of_kind(number)).cast("long").alias(f"n_{kind}")
            for number, kind in enumerate(COUNTED)
        ],
        F.sha2(said(F.filter("spans", lambda s: s["kind_no"] < len(COUNTED))), 256).alias("base_sha256"),
        said(F.col("spans")).alias("spans"),
    )
