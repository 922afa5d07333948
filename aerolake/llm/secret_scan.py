"""Secret scans that look at every distinct text once.

Texts are known by the SHA-256 of their content. A ledger records which rules, in which version, each
content has been scanned by, and what they found. A scan only takes up pairs of content and rule
version that the ledger lacks, and joins the findings back to every path that holds the content.

Everything here is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Change ``version`` with the pattern, and stored content is scanned by the rule again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

_FINDING = "struct<start:int,place:int,kind:string,stop:int,version:int>"


def _matches(text: Column, rule: Rule) -> Column:
    """For each match: the characters since the match before, its own, and those of its group."""
    gaps = F.split(text, rule.pattern, -1)
    whole, group = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    return F.transform(whole, lambda match, i: F.struct(F.length(gaps[i]).alias("gap"), F.length(match).alias("n"), F.length(group[i]).alias("n_group")))


def scan_contents(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan ``blob, text, todo`` by the rules that ``todo`` names; one ledger row per blob.

    Returns ``blob, rules, findings``: the names of the rules that looked, and their findings by
    start, then in the order of ``rules``. Positions count code points; ``stop`` is exclusive.
    """

    def found(place: int, rule: Rule) -> DataFrame:
        hit = contents.where(F.array_contains("todo", rule.name) & F.col("text").rlike(rule.pattern))
        match = hit.select("blob", F.posexplode(_matches(F.col("text"), rule)).alias("i", "m"))
        stop = F.sum(F.col("m.gap") + F.col("m.n")).over(Window.partitionBy("blob").orderBy("i")).cast("int")
        return match.select("blob", (stop - F.col("m.n")).alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), stop.alias("stop"), F.lit(rule.version).alias("version"), "m.n_group").where(F.col("n_group") >= rule.least)

    rows = reduce(DataFrame.union, [found(i, rule) for i, rule in enumerate(rules)])
    findings = rows.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "place", "kind", "stop", "version"))).alias("findings"))
    return contents.select("blob", F.col("todo").alias("rules")).join(findings, "blob", "left").withColumn("findings", F.coalesce("findings", F.array().cast(f"array<{_FINDING}>")))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, path_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan all versions of all paths, using and extending a ledger.

    ``ledger`` holds the second result of earlier calls, appended to one another; None if there is
    none yet. Returns the findings of every row of ``versions`` (``path, blob, findings``) and the
    new ledger rows. A NULL text counts as an empty one. Rows may repeat, and paths be NULL: each
    row gets the findings of its text. Other columns are not looked at.
    """
    named = versions.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    wanted = F.array(*[F.lit(rule.name) for rule in rules])
    if ledger is None:
        new = scan_contents(named.select("blob", "text").dropDuplicates(["blob"]).withColumn("todo", wanted), rules)
        known = new
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        todo = named.select("blob").distinct().join(seen, "blob", "left").select("blob", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("todo")).where(F.size("todo") > 0)
        new = scan_contents(named.select("blob", "text").join(todo, "blob").dropDuplicates(["blob"]), rules)
        kept = ledger.select("blob", "rules", F.filter("findings", lambda f: F.array_contains(wanted, F.concat_ws(":", f["kind"], f["version"]))).alias("findings"))
        known = kept.union(new).groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("findings"))).alias("findings"))
    return named.select("path", "blob").join(known.select("blob", "findings"), "blob", "left"), new


def joined_spans(findings: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Findings as ``kind:start:stop``, comma-joined; only those of ``kinds``, if given."""
    chosen = findings if kinds is None else F.filter(findings, lambda f: f["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")


def count_kind(findings: Column, kind: str) -> Column:
    """How many findings are of one kind."""
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")
