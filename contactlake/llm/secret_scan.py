"""Finds secrets in every version of every file, scanning each distinct content once.

A ledger names contents by their SHA-256 and keeps which version of which rule
has scanned each, with the places found. A scan reads only contents that lack a
rule's present version; findings are joined back to all files with the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlake.llm.tables import read_table, stored
from contactlake.plans.workspace import run_folder
from contactlake.plans.zones import read_partitioned


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``length`` characters.

    Raise ``version`` with every change, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    length: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

SPAN = T.StructType().add("rule", "string").add("start", "integer").add("end", "integer")
LEDGER = T.StructType().add("blob", "string").add("rules", T.ArrayType(T.StringType())).add("found", T.ArrayType(SPAN))
SIZES = "array<struct<gap: int, match: int, value: int>>"
# Contents still to scan are sent to every task up to this number (about 100 MB), to leave out known texts early.
BROADCAST_BLOBS = 500_000
# Each finding is sent to this many tasks, which share the files with its content.
SPREAD = 16


def _blob() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def _scanned(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of ``texts`` (blob, text), each scanned by the rules that its column ``todo`` names.

    Functions give the matches and the texts between them, but not their
    places; running sums of both lengths do.
    """
    by_rule = []
    for rule in rules:
        parts = (F.split("text", rule.pattern, -1), *[
            F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group)) for group in (0, rule.group)])
        sizes = F.arrays_zip(*[F.transform(part, F.length) for part in parts]).cast(SIZES)
        applies = F.array_contains("todo", rule.name) & F.col("text").rlike(rule.pattern)
        by_rule.append(F.when(applies, F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.length).alias("least"), sizes.alias("sizes"))))
    hits = texts.select("blob", "todo", F.explode_outer(F.filter(F.array(*by_rule), lambda r: r.isNotNull())).alias("r"))
    matches = hits.select("blob", "todo", "r.rule", "r.least", F.posexplode_outer("r.sizes").alias("place", "size"))
    end = F.sum(F.col("size.gap") + F.col("size.match")).over(Window.partitionBy("blob", "rule").orderBy("place"))
    span = F.struct("rule", (F.col("end") - F.col("size.match")).alias("start"), "end")
    kept = F.when(F.col("size.value") >= F.col("least"), span)
    return matches.withColumn("end", end.cast("int")).groupBy("blob").agg(
        F.any_value("todo").alias("rules"), F.collect_list(kept).alias("found"))


class SecretLedger:
    """The scanned contents and their findings, stored as Parquet at ``path`` and only appended to.

    Each row stands for itself, so a scan that stopped is finished by the next
    one. One scan runs at a time for each ledger.
    """

    def __init__(self, spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES):
        self.spark, self.path, self.rules = spark, path, rules

    def entries(self) -> DataFrame:
        """One row for each scan of a content: the rule versions applied and what they found."""
        return read_partitioned(self.spark, self.path, LEDGER, (), LEDGER.names)

    def _unseen(self, files: DataFrame) -> DataFrame:
        """Each content once, with the rule versions that have not scanned it in ``todo``."""
        wanted, entries = F.array(*[F.lit(r.name) for r in self.rules]), self.entries()
        if entries.isEmpty():
            return files.groupBy("blob").agg(F.any_value("text").alias("text")).withColumn("todo", wanted)
        known = entries.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
        todo = F.when(F.col("known").isNull(), wanted).otherwise(F.array_except(wanted, "known"))
        blobs = files.select("blob").distinct().join(known, "blob", "left").select("blob", todo.alias("todo"))
        blobs = stored(blobs.where(F.size("todo") > 0), "unseen")
        if blobs.count() <= BROADCAST_BLOBS:
            files = files.join(F.broadcast(blobs.select("blob")), "blob", "left_semi")
        return files.groupBy("blob").agg(F.any_value("text").alias("text")).join(blobs, "blob")

    def scan(self, files: DataFrame) -> None:
        """Scans the texts of ``files`` by every rule whose present version has not scanned them.

        ``files`` holds one row for each version of a file, with its content
        in ``text``; NULL counts as empty. Other columns are ignored.
        """
        text = F.coalesce("text", F.lit(""))
        unseen = self._unseen(files.select(_blob().alias("blob"), text.alias("text")))
        _scanned(unseen, self.rules).write.mode("append").parquet(self.path)

    def findings(self, files: DataFrame, *keys: str) -> DataFrame:
        """The ``keys`` of each row of ``files`` with ``found``: rule, start and end of each secret in its text.

        Places count code points from 0, ends excluded. ``found`` is empty for
        texts without secrets and for those not scanned yet.
        """
        names = [r.name for r in self.rules]
        spans = self.entries().select("blob", F.explode("found").alias("span")).where(F.col("span.rule").isin(names))
        found = spans.groupBy("blob").agg(F.collect_set("span").alias("found"))
        found = found.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        turn = (F.monotonically_increasing_id() % SPREAD).cast("int")
        rows = files.select(F.struct(*keys).alias("key"), _blob().alias("blob"), turn.alias("turn"))
        none = F.array().cast(T.ArrayType(SPAN))
        return rows.join(found, ["blob", "turn"], "left").select("key.*", F.coalesce("found", none).alias("found"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts and digest of the first three kinds, and the places of all kinds."""
    docs, ledger = read_table(spark, tables, "documents"), SecretLedger(spark, run_folder(spark, "secrets"))
    ledger.scan(docs)
    names, kinds = (F.array(*[F.lit(v) for v in c]) for c in zip(*[(r.name, r.kind) for r in RULES]))
    order = F.transform("found", lambda s: F.struct(s.start, F.array_position(names, s.rule).cast("int").alias("kind"), s.end))
    places = ledger.findings(docs, "doc_id").select("doc_id", F.array_sort(order).alias("places"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s.kind), s.start, s.end)), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("places", lambda s: s.kind == kind)).cast("long")

    return places.select(
        "doc_id", count(1).alias("n_assign"), count(2).alias("n_access"), count(3).alias("n_hex"),
        F.sha2(listed(F.filter("places", lambda s: s.kind <= 3)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("places")).alias("spans"))
