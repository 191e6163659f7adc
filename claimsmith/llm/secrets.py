"""Secrets in texts, including credentials that come in several parts.

Strong patterns are secrets on their own. A weak one, such as a short
password, is reported only next to what it opens: an identifier and an
endpoint within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.common import broadcast_if_small, stored

#: Pattern, group whose length counts, and least length, by kind.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: The names below may follow a prefix that ends in an underscore or a hyphen, as in DB_USER.
NAME = r"(?<![\p{L}\p{N}])"
WEAK = (rf"""(?i){NAME}(password|passwd|pass|pwd|pw|secret|token|api[_-]?key|auth|secret[_-]?(?:access[_-]?)?key|private[_-]?key)["']?\x20*[:=]\x20*["']?([^\s"',;]+)""", 2, 4)
IDENTIFIER = (rf"""(?i)({NAME}(user|username|user[_-]?id|login|account|client[_-]?id|(?<!secret[_-])access[_-]?key([_-]?id)?)["']?\x20*[:=]\x20*["']?[^\s"',;]{{2,}}|AKIA[A-Z0-9]{{4,}})""", 0, 4)
ENDPOINT = (rf"""(?i)(\b[a-z][a-z0-9+.-]{{1,15}}://[^\s"'<>]+|{NAME}(host|hostname|server|endpoint|url)["']?\x20*[:=]\x20*["']?[^\s"',;]{{3,}})""", 0, 4)
#: Parts belong together if they begin at most so many characters apart.
SCOPE = 300
LINKED = "linked"


def _matches(text: Column, rule: tuple[str, int, int]) -> Column:
    """Array of (start, end) of a rule's matches, in code points, end exclusive.

    Splitting a text at a pattern gives what lies between its matches, so the
    lengths of both, added up, are the positions.
    """
    pattern, group, least = rule
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("own"))
    parts = F.filter(parts, lambda p: p["all"].isNotNull())
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["all"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(part["own"]) >= least, F.concat(state["found"], own))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def scan_secrets(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """A row per row of ``docs``: doc (the row as a struct) and spans, an array
    of (start, rank, end, kind) in order of start and kind: ``assign``,
    ``access``, ``hex``, then ``linked`` for weak secrets with their complements.

    Null and empty texts have no spans. Repeated rows are scanned each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row"),
        *(_matches(text, rule).alias(kind) for kind, rule in STRONG.items()), _matches(text, WEAK).alias("weak"), text.alias("text"))
    return _link(scanned)


def _link(scanned: DataFrame) -> DataFrame:
    """Add the weak secrets that have an identifier and an endpoint in scope."""
    some = F.size("weak") > 0  # the complements matter only beside a weak secret
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")
    scanned = stored(scanned.select(
        "doc", "row", *STRONG, "weak",
        F.when(some, _matches(F.col("text"), IDENTIFIER)).otherwise(none).alias("identifier"),
        F.when(some, _matches(F.col("text"), ENDPOINT)).otherwise(none).alias("endpoint")), "secret_parts")

    cell = lambda start: F.floor(start / SCOPE)
    weak = scanned.select("row", F.explode("weak").alias("span")).withColumn("cell", cell(F.col("span.start")))
    for part in ("identifier", "endpoint"):
        # An interval join: parts in scope lie in the same cell or next to it.
        near = (scanned.select(F.col("row").alias("r"), F.explode(part).alias("part"))
                .select("r", F.col("part.start").alias("at"), F.explode(F.array(*(
                    cell(F.col("part.start")) + i for i in (-1, 0, 1)))).alias("c")))
        weak = weak.join(near, (F.col("row") == F.col("r")) & (F.col("cell") == F.col("c"))
                         & (F.abs(F.col("span.start") - F.col("at")) <= SCOPE), "left_semi")
    linked = stored(weak.groupBy("row").agg(F.collect_list("span").alias(LINKED)), "linked_secrets")
    def labelled(rank: int, kind: str) -> Column:
        return F.transform(F.coalesce(F.col(kind), none), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    spans = F.sort_array(F.concat(*(labelled(*x) for x in enumerate([*STRONG, LINKED]))))
    return scanned.join(broadcast_if_small(linked), "row", "left").select("doc", spans.alias("spans"))


def redact_secrets(docs: DataFrame, *, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every span by ``mark``; columns as in ``docs``, texts without
    secrets unchanged."""
    scanned = scan_secrets(docs, text_col=text_col)
    text = F.col("doc").getField(text_col)

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]  # an overlapping span has its mark already
        kept = F.concat(state["out"], text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, kept).otherwise(state["out"]).alias("out"))

    redacted = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                           lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    return scanned.select(*(
        F.when(F.size("spans") > 0, redacted).otherwise(text).alias(c) if c == text_col else F.col("doc").getField(c).alias(c)
        for c in docs.columns))
