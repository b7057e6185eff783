"""Mixing sources to target weights by hierarchical budgeting.

A tree of groups (say domain, language, source) carries weights. A token budget flows from the root
to the leaves by weight. A group that can't use its share, even repeated for the most epochs allowed,
leaves the rest to its siblings; only what they can't take goes back to its parent's. Each leaf
then takes its tokens from epochs in seeded orders: whole epochs, and the start of one more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.llm.batches import staged

#: Weights of one level by name: either a number for all, or names with weights and None for the rest.
Weights = Mapping[str | None, float] | float

PLACES = 4096


def _share(total: float, wants: list[tuple[float, float]]) -> list[float]:
    """Split ``total`` by weight among (weight, capacity), none over its capacity, until it or they run out."""
    given = [0.0] * len(wants)
    open_ = {i for i, (weight, most) in enumerate(wants) if weight > 0 and most > 0}
    left = total
    while open_ and left > 0:
        weight = sum(wants[i][0] for i in open_)
        full = {i for i in open_ if left * wants[i][0] / weight >= wants[i][1]}
        if not full:
            for i in open_:
                given[i] = left * wants[i][0] / weight
            break
        for i in full:
            given[i] = wants[i][1]
        left -= sum(wants[i][1] for i in full)
        open_ -= full
    return given


def budget(capacity: dict[tuple[str | None, ...], float], weights: list[Weights], total: float) -> dict[tuple[str | None, ...], float]:
    """Tokens for each leaf. ``capacity`` maps leaf paths to the most tokens they can give; ``weights`` has one entry a level."""
    depth = len(weights)

    def weight(path: tuple[str | None, ...]) -> float:
        level = weights[len(path) - 1]
        return float(level if isinstance(level, (int, float)) else level.get(path[-1], level.get(None, 0.0)))

    def usable(path: tuple[str | None, ...]) -> bool:
        return all(weight(path[: i + 1]) > 0 for i in range(len(path)))

    sums: dict[tuple[str | None, ...], float] = {}
    children: dict[tuple[str | None, ...], set[tuple[str | None, ...]]] = {}
    for leaf, most in capacity.items():
        for i in range(depth + 1):
            sums[leaf[:i]] = sums.get(leaf[:i], 0.0) + (most if usable(leaf) else 0.0)
            if i:
                children.setdefault(leaf[: i - 1], set()).add(leaf[:i])
    given = {(): min(total, sums.get((), 0.0))}
    for _ in range(depth):
        below = {}
        for path, tokens in given.items():
            own = sorted(children.get(path, ()), key=str)
            below |= dict(zip(own, _share(tokens, [(weight(c), sums[c]) for c in own])))
        given = below
    return given if depth and capacity else {}


def word_count(text: Column) -> Column:
    """Words between white space: a token count that costs no tokenizer."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S++")), F.lit(0)).cast("long")


def mix(docs: DataFrame, levels: list[Column], weights: list[Weights], tokens: Column, total: float | None = None, max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """The chosen rows of ``docs`` with ``n_tokens`` and ``epochs``, how many times a row is taken (both replaced if there).

    ``levels`` are the tree's levels from the top. ``total`` tokens are asked for; None asks for as many as there are. A leaf
    takes whole epochs of itself and a prefix of one more in a seeded order, up to its last row that fits, so its
    tokens fall short of its budget by less than one row. Rows without tokens and rows of weight 0 are left out; nulls in a
    level are a group of their own; equal rows are taken alike. An empty table gives an empty one.
    """
    columns = [c for c in docs.columns if c not in ("n_tokens", "epochs")]
    extra = max(docs.columns, key=len) + "_"  # a name that no column has
    names = [f"_level{i}" for i in range(len(levels))]
    leaf = F.struct(*[level.cast("string").alias(n) for level, n in zip(levels, names)])
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(PLACES)).cast("int")
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_col))
    keys = [F.to_json(leaf, {"ignoreNullFields": "false"}).alias("_leaf"), place.alias("_place")]
    counted = docs.select(*keys, leaf.alias("_path"), tokens.cast("long").alias("_tokens")).groupBy("_leaf", "_path", "_place")
    # one row a leaf and place: the size of the tree, not of the corpus
    places = staged(counted.agg(F.sum("_tokens").alias("held")).where("held > 0"), "mixture")
    leaves = places.groupBy("_leaf", "_path").agg(F.sum("held").alias("held")).collect()
    held = {tuple(r._path): float(r.held) for r in leaves}
    given = budget({path: n * max_epochs for path, n in held.items()}, weights, sum(held.values()) if total is None else float(total))
    # shares are sums of fractions: what they miss of a whole token is rounding
    plan = [(r._leaf, *map(int, divmod(round(given[tuple(r._path)], 6), r.held))) for r in leaves]
    plans = docs.sparkSession.createDataFrame(plan, "_leaf string, whole int, rest long")
    # the place where a leaf's prefix ends
    up_to = Window.partitionBy("_leaf").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    before = places.withColumn("before", F.coalesce(F.sum("held").over(up_to), F.lit(0)))
    cut = before.join(plans, "_leaf").where("before <= rest and rest < before + held").select("_leaf", "whole", "rest", "before", F.col("_place").alias("cut"))
    # ``cut`` has a row for each leaf, all of which the budget holds already: small enough to broadcast
    rows = docs.select(F.struct(*docs.columns).alias("_row"), *keys, order.alias("_order"))
    # the last row of that place that fits: only rows of that one place are put in order, as numbers without their texts
    edge = rows.join(F.broadcast(cut), "_leaf").where("_place = cut").select("_row.*", F.struct("_leaf", "_order", F.expr("rest - before").alias("room")).alias(extra))
    numbers = edge.select(f"{extra}.*", tokens.cast("long").alias("_tokens"))
    summed = numbers.withColumn("sum", F.sum("_tokens").over(Window.partitionBy("_leaf").orderBy("_order")))
    last = summed.where("sum <= room").groupBy("_leaf").agg(F.max("_order").alias("last"))
    ends = staged(cut.join(last, "_leaf", "left"), "mixture-ends")
    inside = (F.col("_place") < F.col("cut")) | ((F.col("_place") == F.col("cut")) & F.coalesce(F.col("_order") <= F.col("last"), F.lit(False)))
    taken = rows.join(F.broadcast(ends), "_leaf").withColumn("epochs", F.col("whole") + inside.cast("int")).where("epochs > 0")
    # exploding leaves out rows without tokens and, unlike a filter, counts a text once
    held_tokens = F.explode(F.filter(F.array(tokens.cast("long")), lambda n: n > 0))
    return taken.select("_row.*", F.col("epochs").alias(extra)).select(*columns, held_tokens.alias("n_tokens"), F.col(extra).alias("epochs"))


#: The mixture for training: long texts are favoured, then languages, and sources of a language count alike.
DOMAIN_WEIGHTS = {"long": 0.6, "short": 0.4}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2, None: 0.05}
SOURCE_WEIGHTS = 1.0


def mix_documents(docs: DataFrame) -> DataFrame:
    """The training mixture of ``docs``: as many tokens as they hold, dealt by domain, language and source."""
    domain = F.when(F.length("text") >= 4000, "long").otherwise("short")
    return mix(docs, [domain, F.col("lang"), F.col("source")], [DOMAIN_WEIGHTS, LANGUAGE_WEIGHTS, SOURCE_WEIGHTS], word_count(F.col("text")))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the training mixture takes, and how often."""
    return mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
