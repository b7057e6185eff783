"""Secret scans that tell live credentials from copied examples by who else holds them.

Patterns find candidates in each text. A value that only a few repositories of one owner hold looks live;
one that many owners or many repositories share is an example copied from a manual. Ownership is counted over the whole
corpus by the value's hash, so no secret is written or shuffled, and a value held everywhere is
counted in parts before it meets in one place. Built-in SQL functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.batches import staged
from fleetline.llm.spans import count_kind, listed, matches, overlaps

KINDS = ["assign", "access", "hex", "key"]
ASSIGN, ACCESS, HEX, KEY = range(4)

_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_ASSIGN = _NAMES + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]++"""
_TO_VALUE = "^" + _NAMES + r"""["']?\x20*[:=]\x20*["']?"""
_ACCESS = r"AKIA[A-Z0-9]{16,}+"
_HEX = r"[0-9a-f]{24,}+"
#: Long runs with digits and letters of both cases, as generated keys have and words don't.
_KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{32,}+"


def find_secrets(text: Column) -> Column:
    """Candidate spans of a text; ``value`` is the hash of the secret itself, without the name it is assigned to."""
    text = F.coalesce(text, F.lit(""))
    hashed = lambda spans, value: F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], F.sha2(value(s["match"]), 256).alias("value")))
    bare = lambda m: F.regexp_replace(m, _TO_VALUE, "")
    named = F.filter(matches(text, _ASSIGN, ASSIGN, text.rlike(_NAMES + r"""["']?\x20*[:=]""")), lambda s: F.length(bare(s["match"])) >= 6)
    access = matches(text, _ACCESS, ACCESS, F.contains(text, F.lit("AKIA")))
    digits = matches(text, _HEX, HEX, text.rlike(_HEX))
    keys = matches(text, _KEY, KEY, text.rlike(r"[A-Za-z0-9+/_-]{32}"))
    return F.concat(hashed(named, bare), hashed(access, lambda m: m), hashed(digits, lambda m: m), hashed(keys, lambda m: m))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "repo", owner_col: str = "owner", live_owners: int = 1, live_repos: int = 10) -> DataFrame:
    """One row per input row: its id and ``found``, its secrets by place.

    Each has ``start``, ``end``, ``kind``, ``repos`` and ``owners`` (distinct holders of its value in all rows) and
    ``live``: at most ``live_owners`` owners and ``live_repos`` repositories hold it. Named, access and hex secrets are always listed; other long
    keys only where they look live and touch none of those. Null texts hold none; null repositories and owners
    aren't counted; repeated rows count once for ownership and are each returned.
    """
    columns = [F.col(id_col).alias("id"), F.col(repo_col).cast("string").alias("repo"), F.col(owner_col).cast("string").alias("owner")]
    spans = docs.select(*columns, find_secrets(F.col(text_col)).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"] != KEY)
    own = F.when(F.size("spans") == 0, F.col("spans")).otherwise(F.filter("spans", lambda s: (s["kind"] != KEY) | ~overlaps(s, base)))
    scanned = staged(spans.withColumn("spans", own).withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = scanned.select("row", "repo", "owner", F.explode("spans").alias("s"))
    holders = each.groupBy(F.col("s.value").alias("value")).agg(F.count_distinct("repo").alias("repos"), F.count_distinct("owner").alias("owners"))
    # read back from storage, so that adaptive execution may split the join at a value that very many texts hold
    holders = staged(holders, "secret-holders")
    judged = each.select("row", "s", F.col("s.value").alias("value")).join(holders, "value")
    secret = F.struct("s.start", "s.end", "s.kind", "repos", "owners", ((F.col("owners") <= live_owners) & (F.col("repos") <= live_repos)).alias("live"))
    kept = judged.select("row", secret.alias("secret")).where("secret.kind <> 3 or secret.live")
    found = kept.groupBy("row").agg(F.array_sort(F.collect_list("secret")).alias("found"))
    out = scanned.select("row", "id").join(found, "row", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document. A document stands for a repository, and its source for the owner."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", F.col("doc_id").alias("repo"), F.col("source").alias("owner"))
    found = F.col("found")
    base = F.filter(found, lambda s: s["kind"] != KEY)
    return scan_secrets(docs).select(
        "doc_id",
        count_kind(found, ASSIGN).alias("n_assign"),
        count_kind(found, ACCESS).alias("n_access"),
        count_kind(found, HEX).alias("n_hex"),
        F.sha2(listed(base, KINDS), 256).alias("base_sha256"),
        listed(found, KINDS).alias("spans"),
        F.size(F.filter(found, lambda s: s["live"])).cast("long").alias("n_live"),
    )
