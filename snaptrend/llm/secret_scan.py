"""Secret scan with a ledger of scanned contents.

Every version of every document is addressed by the hash of its text. The ledger remembers which content
was scanned under which version of which rule, so a later scan reads only contents and rule versions that
it has not seen, and findings are joined back to all documents that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if the whole match also has the form ``keep``.

    ``mask`` is what redaction replaces, ``pattern`` unless given. Change ``version`` with the patterns: the
    ledger then scans all contents for this rule again.
    """

    kind: str
    pattern: str
    keep: str | None = None
    mask: str | None = None
    version: int = 1


_NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", _NAMED + r"[A-Za-z0-9+/_.=-]+", rf"\A{_NAMED}[A-Za-z0-9+/_.=-]{{6,}}\z", _NAMED + r"[A-Za-z0-9+/_.=-]{6,}"),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
LEDGER_SCHEMA = "blob_id string, kind string, rule_version int, spans array<struct<start:bigint,end:bigint>>"


def content_id(text: Column) -> Column:
    """Address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; where nothing is written yet, an empty one."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _current(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    return ledger.where(F.struct("kind", "rule_version").isin([F.struct(F.lit(r.kind), F.lit(r.version)) for r in rules]))


def unseen_contents(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Each content of ``versions`` (path, text) with rules still to run: blob_id, path of one holder, kinds."""
    done = _current(ledger, rules).groupBy("blob_id").agg(F.collect_set("kind").alias("done"))
    blobs = versions.select("path", content_id(F.col("text")).alias("blob_id")).groupBy("blob_id").agg(F.min("path").alias("path"))
    kinds = F.array_except(F.array(*[F.lit(r.kind) for r in rules]), F.coalesce("done", F.array().cast("array<string>")))
    return blobs.join(done, "blob_id", "left").select("blob_id", "path", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Secrets in ``texts`` (blob_id, text, kinds): blob_id, kind, spans in code points, in order.

    A text alternates between gaps and matches, so a match's place is a running sum of their lengths.
    """

    def matches(rule: Rule) -> Column:
        kept = (lambda match: match.rlike(rule.keep)) if rule.keep else (lambda match: F.lit(True))
        gaps = F.transform(F.split("text", rule.pattern, -1), F.char_length)
        found = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)),
                            lambda match: F.struct(F.char_length(match).alias("width"), kept(match).alias("kept")))
        wanted = F.array_contains("kinds", rule.kind) & F.col("text").rlike(rule.pattern)
        return F.when(wanted, F.struct(F.lit(rule.kind).alias("kind"), F.arrays_zip(gaps.alias("gap"), found.alias("found")).alias("parts")))

    each = texts.select("blob_id", F.explode(F.array(*map(matches, rules))).alias("hit")).where("hit is not null")
    parts = (
        each.select("blob_id", "hit.kind", F.posexplode("hit.parts").alias("pos", "part"))
        .where("part.found is not null")
        .select("blob_id", "kind", "pos", "part.gap", "part.found.width", "part.found.kept")
        .distinct()  # a row that is in the input twice is read twice
    )
    reached = Window.partitionBy("blob_id", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = parts.withColumn("end", F.sum(F.col("gap") + F.col("width")).over(reached))
    span = F.struct((F.col("end") - F.col("width")).alias("start"), "end")
    return ends.where("kept").groupBy("blob_id", "kind").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def scan(docs: DataFrame, ledger_path: str, id_column: str = "doc_id", text_column: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scans what the ledger lacks, adds it there, and returns the secrets of every row of ``docs``.

    Columns: ``id_column`` and ``secrets``, an array of (start, kind, end) by start, then in the order of
    ``rules``; empty where nothing was found. Of documents with equal text one is scanned. Null texts count as
    empty; repeated rows and null ids come back as they are.
    """
    spark = docs.sparkSession
    versions = docs.select(F.col(id_column).alias("path"), F.coalesce(text_column, F.lit("")).alias("text"))
    todo = unseen_contents(versions, read_ledger(spark, ledger_path), rules)
    holder = versions.withColumn("own", content_id(F.col("text"))).alias("v").join(
        todo.alias("t"), F.col("v.path").eqNullSafe(F.col("t.path")) & (F.col("v.own") == F.col("t.blob_id")))
    texts = holder.select("blob_id", "text", "kinds")
    numbers = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    found = find_spans(texts, rules)
    scanned = todo.select("blob_id", F.explode("kinds").alias("kind")).join(found, ["blob_id", "kind"], "left")
    scanned.select("blob_id", "kind", numbers[F.col("kind")].alias("rule_version"),
                   F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans")
                   ).write.mode("append").parquet(ledger_path)

    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    secrets = (
        _current(read_ledger(spark, ledger_path), rules)
        .select("blob_id", "kind", order.alias("nth"), F.explode("spans").alias("span"))
        .groupBy("blob_id")
        .agg(F.array_sort(F.collect_set(F.struct("span.start", "nth", "kind", "span.end"))).alias("secrets"))
    )
    empty = F.array().cast("array<struct<start:bigint,nth:bigint,kind:string,end:bigint>>")
    return (
        versions.select("path", content_id(F.col("text")).alias("blob_id"))
        .join(secrets, "blob_id", "left")
        .select(F.col("path").alias(id_column),
                F.transform(F.coalesce("secrets", empty), lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("secrets"))
    )


def redacted(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``text`` with every secret replaced by its kind in brackets."""
    for rule in rules:
        text = F.regexp_replace(text, rule.mask or rule.pattern, f"[{rule.kind}]")
    return text
