"""Secret scan: candidates by pattern, told apart by how many repositories and owners hold them.

Built from Spark SQL functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.session import materialized

# Kind, pattern, and the group that holds the secret value. Java's (?i) covers ASCII letters only.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = {"assign": (ASSIGN, 2), "access": (r"AKIA[A-Z0-9]{16,}+", 0), "hex": (r"[0-9a-f]{24,}+", 0)}
# Long runs of letters and digits that no keyword announces. They count only where their owners are few.
OPAQUE = {"opaque": (r"[A-Za-z0-9+/_-]{24,}+", 0)}
KINDS = [*BASE, *OPAQUE]
SHORTEST_VALUE = 6


def _hits(text: Column, found: Column, kind: str, pattern: str, group: int) -> Column:
    """One struct per match: the characters since the last match, and its own length and value."""
    between = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    hits = F.transform(found, lambda m, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"), F.length(F.get(between, i)).alias("gap"),
        F.length(m).alias("size"), F.get(values, i).alias("value")))
    return F.when(F.size(found) > 0, hits)


def candidates(docs: DataFrame, id_col: str, text_col: str, owner: Column, repository: Column) -> DataFrame:
    """(id, kind, start, end, value, owner, repository) of every match in every whole text; offsets count characters."""
    patterns = BASE | OPAQUE
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), owner.alias("owner"), repository.alias("repository")).where("id is not null")
    rows = rows.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, (p, _) in patterns.items()))
    rows = rows.where(" or ".join(f"size({k}) > 0" for k in patterns))
    empty = F.array().cast("array<struct<kind:int,nth:int,gap:int,size:int,value:string>>")
    hits = F.concat(*(F.coalesce(_hits(F.col("text"), F.col(k), k, p, g), empty) for k, (p, g) in patterns.items()))
    rows = rows.select("id", "owner", "repository", F.explode(hits).alias("hit")).select("id", "owner", "repository", "hit.*")
    # Up to the nth match, rows that share an id (and so the text) are summed together: as often as there are such rows.
    upto = Window.partitionBy("id", "kind").orderBy("nth")
    rows = rows.withColumn("total", F.sum(F.col("gap") + F.col("size")).over(upto)).withColumn("copies", F.expr("count(*)").over(upto))
    rows = rows.withColumn("end", F.expr("total div (copies div (nth + 1))")).withColumn("start", F.col("end") - F.col("size"))
    opaque = F.col("kind") == KINDS.index("opaque")
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    return rows.where((F.length("value") >= SHORTEST_VALUE) & (~opaque | mixed)).select("id", "kind", "start", "end", "value", "owner", "repository")


def find_secrets(docs: DataFrame, owner: Column, repository: Column, example_owners: int = 3, example_repositories: int = 5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every document with secrets; spans are (start, kind, end, live), in order.

    A value held by at least ``example_owners`` owners or
    ``example_repositories`` repositories across all documents is a widely
    copied example; any other is live. Matches of the base kinds are always
    listed; opaque runs only if they are live. Documents without spans, with
    null texts or null ids have no row; a null owner counts as none. Rows that
    share an id must not differ in text, as their spans are merged.
    """
    found = candidates(docs, id_col, text_col, owner, repository).withColumn("secret", F.sha2("value", 256)).drop("value")
    found = materialized(found, "secret-candidates")  # few rows, read twice: texts are searched once
    spread = (
        found.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("secret").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    )
    # Read from a table, so that adaptive execution can split the join on a very common value.
    spread = materialized(spread, "secret-owners")
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    told = found.join(spread, "secret").withColumn("live", live).where(f"live or kind <> {KINDS.index('opaque')}")
    return told.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end", "live"))).alias("spans"))


def redact(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live secret in its text replaced by ``mark``; all other rows and columns as they are."""
    live = secrets.select(F.col("id").alias("secret_id"), F.filter("spans", lambda s: s["live"]).alias("secret_spans")).where("size(secret_spans) > 0")
    text = F.col(text_col)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - done["at"], F.lit(0))
        before = text.substr((done["at"] + 1).cast("int"), gap.cast("int"))
        more = F.struct(span["end"].alias("at"), F.concat(done["parts"], F.array(before, F.lit(mark))).alias("parts"))
        return F.when(span["end"] > done["at"], more).otherwise(done)

    def whole(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), text.substr((done["at"] + 1).cast("int"), F.length(text)))

    clean = F.when(F.col("secret_spans").isNotNull(), F.aggregate("secret_spans", start, add, whole)).otherwise(text)
    joined = docs.join(live, docs[id_col] == live["secret_id"], "left")
    return joined.withColumn(text_col, clean).select(docs.columns)
