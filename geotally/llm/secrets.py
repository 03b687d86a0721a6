"""Secret scans with a ledger: every text is scanned once for each version of a rule.

Texts are addressed by their content, so copies of a text, and versions that
return, count as one blob.  The ledger remembers which rules saw a blob and what
they found; a later scan reads only blobs that are new to a rule.  Findings are
then joined back to every row that holds the blob.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.text import utf8
from geotally.session import path_exists


@dataclass(frozen=True)
class Rule:
    """Finds non-overlapping matches of a pattern whose ``group`` is long enough."""

    kind: str
    pattern: bytes
    least: int
    group: int = 0
    #: One of these, in lower case, is in every text with a match; saves most of the work.
    hints: tuple[bytes, ...] = ()

    @property
    def version(self) -> str:
        """Name of the rule with a checksum of all that decides what it finds."""
        return f"{self.kind}-{zlib.crc32(repr((self.pattern, self.least, self.group, self.hints)).encode()):08x}"

    def spans(self, text: bytes, lower: bytes) -> list[tuple[int, int]]:
        """Start and end of every match, in bytes."""
        if self.hints and not any(x in lower for x in self.hints):
            return []
        return [m.span() for m in re.finditer(self.pattern, text) if m.end(self.group) - m.start(self.group) >= self.least]


#: Assigned passwords and keys, cloud access keys, and long hexadecimal strings.
RULES = (
    Rule("assign", rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2,
         (b"passw", b"secret", b"token", b"api")),
    Rule("access", rb"AKIA[A-Z0-9]+", 18, 0, (b"akia",)),
    Rule("hex", rb"[0-9a-f]{16,}", 16),
)

LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<start: long, rule: string, end: long>>"


def scan_text(text: bytes, rules: list[Rule]) -> list[tuple[int, str, int]]:
    """``(start, rule version, end)`` of all findings, in characters."""
    lower = text.lower()
    found = [(a, rule.version, b) for rule in rules for a, b in rule.spans(text, lower)]
    if found and not text.isascii():
        place = lambda at: len(text[:at].decode("utf-8", "replace"))
        found = [(place(a), version, place(b)) for a, version, b in found]
    return found


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All scans recorded so far; those of a write that was cut short count as far as they got."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(ledger)


def scan_unseen(versions: DataFrame, ledger: str, rules: tuple[Rule, ...], id_col: str, text_col: str) -> None:
    """Scan each blob of ``versions`` by the rules that haven't seen it, and add the findings to the ledger."""
    spark = versions.sparkSession
    by_version = {x.version: x for x in rules}
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    wanted = F.array(*map(F.lit, by_version))
    rows = versions.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), "blob", F.col(text_col).alias("text"))
    # one row stands for all that hold a blob, so that copies don't meet in one task
    todo = (rows.groupBy("blob").agg(F.min("id").alias("id")).join(seen, "blob", "left")
            .withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))).where("size(rules) > 0"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "rule", "end"), x)) for x in scan_text(text, [by_version[r] for r in own])]
                     for text, own in zip(utf8(batch["text"]), batch["rules"].to_pylist(), strict=True)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("rule", pa.string()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(found, kind)], ["blob", "rules", "spans"])

    unseen = rows.join(todo.select("id", "blob", "rules"), ["id", "blob"])
    unseen.select("text", "blob", "rules").mapInArrow(work, LEDGER_SCHEMA).write.parquet(f"{ledger}/scan-{uuid.uuid4().hex}")


def blob_of(text: Column) -> Column:
    """Content address of a text; a null one counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text", spread: int = 16) -> DataFrame:
    """``versions`` with ``findings``: an array of ``(start, kind, end)`` by start, then in the order of the rules.

    Every row is a version of some path; ``id_col`` names it.  Places count
    characters, the end exclusive.  ``ledger`` is a folder on shared storage
    that belongs to these rules' history; scans with the same ledger share
    their work, also after a stop.  Null and empty texts have no findings;
    repeated rows each get theirs.  A column named ``findings`` is replaced,
    all others pass through.
    """
    order = {x.version: i for i, x in enumerate(rules)}
    versions = versions.drop("findings")
    scan_unseen(versions.select(id_col, text_col, blob_of(F.col(text_col)).alias("blob")), ledger, rules, id_col, text_col)

    number = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    current = F.filter("spans", lambda x: x["rule"].isin(list(order)))
    found = (read_ledger(versions.sparkSession, ledger).select("blob", F.explode(current).alias("x")).distinct()
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("x.start", number[F.col("x.rule")].alias("rule"), "x.end"))).alias("x")))
    kinds = F.array(*(F.lit(x.kind) for x in rules))
    findings = F.transform("x", lambda x: F.struct(x["start"].alias("start"), F.get(kinds, x["rule"]).alias("kind"), x["end"].alias("end")))
    # a blob that very many rows hold meets them in several tasks
    found = found.select(F.col("blob").alias("_blob"), findings.alias("findings"), F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_part"))
    rows = versions.withColumn("_blob", blob_of(F.col(text_col))).withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(spread)).cast("int"))
    empty = F.array().cast("array<struct<start: long, kind: string, end: long>>")
    return rows.join(found, ["_blob", "_part"], "left").select(
        *(F.col(f"`{c}`") for c in versions.columns), F.coalesce("findings", empty).alias("findings"))
