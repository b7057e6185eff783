"""SimHash near-duplicates by tiled exact comparison.

Equal fingerprints collapse first. The distinct ones are laid out in tiles by the bit counts of
their four 16-bit quarters. Two fingerprints within ``radius`` bits differ by at most ``radius`` in
the sum of those four counts, so all other pairs of tiles are skipped, and each pair of tiles left
is compared whole with exclusive-or and bit counts in numpy. Every task returns a spanning forest of
its links, never all pairs, and the forests join into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.shipping import ship_by_value
from fleetline.llm.batches import slices, staged
from fleetline.llm.components import connected_components

SEED = 42
QUARTERS = 4
TILE_ROWS = 4096
COMPARED = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over all word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, COMPARED):
        ones += np.unpackbits(hashes[i : i + COMPARED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, text_col: str = "text", other: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``other`` and ``fp``, the fingerprint's 64 bits as a signed long."""
    chosen = docs.select(*other, F.col(text_col).alias("_text"))
    schema = chosen.drop("_text").withColumn("fp", F.lit(None).cast("long")).schema
    for field in schema:
        field.nullable = True

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            values = np.array([fingerprint(t, shingle) for t in part.column("_text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(values.view(np.int64))], [*other, "fp"])

    return chosen.mapInArrow(hashed, schema)


def _neighbours(radius: int) -> list[tuple[int, ...]]:
    """Offsets between the quarters' bit counts of two tiles that can hold a link; one of each opposite pair."""
    near = [x for x in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, x)) <= radius]
    return [x for x in near if x >= (0,) * QUARTERS]


def _forest(hosts: np.ndarray, guests: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join just what all pairs within ``radius`` would join."""
    nodes = np.concatenate([hosts, guests])
    label = np.arange(len(nodes))
    rows = max(1, COMPARED // max(1, len(guests)))
    for i in range(0, len(hosts), rows):
        a, b = np.nonzero(np.bitwise_count(hosts[i : i + rows, None] ^ guests) <= radius)
        a, b = a + i, b + len(hosts)
        while len(a):
            la, lb = label[a], label[b]
            apart = la != lb
            a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
            np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
            while (label != label[label]).any():
                label = label[label]
    linked = nodes != nodes[label]
    return nodes[linked], nodes[label[linked]]


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` that differ in at most ``radius`` bits."""
    shifted = [F.bit_count(F.shiftrightunsigned("fp", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    placed = distinct.select("fp", F.array(*[x.cast("int") for x in shifted]).alias("cell"))
    # 17 values in each of four quarters: at most 83,521 cells, whatever the input
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    tiled = placed.join(F.broadcast(sizes), "cell").withColumn("tile", F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int"))
    tiles = staged(tiled.groupBy("cell", "tile").agg(F.collect_list("fp").alias("fps"), F.first("tiles").alias("tiles")), "simhash-tiles")
    offsets = F.array(*[F.array(*map(F.lit, x)) for x in _neighbours(radius)])
    near = F.explode(F.transform(offsets, lambda o: F.zip_with("cell", o, lambda c, d: c + d))).alias("cell")
    # a tile is host in its own cell, once for each part of its guests, and guest in every cell near it
    sent = tiles.select("tile", "fps", near).join(F.broadcast(sizes), "cell")
    sent = sent.select("cell", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("host"), F.col("tile").alias("guest"), F.lit(False).alias("is_host"), "fps")
    parts = sizes.select("tiles", near).join(sizes.select("cell"), "cell", "left_semi").groupBy("cell").agg(F.max("tiles").alias("parts"))
    hosts = tiles.select("cell", "tile", "fps").join(F.broadcast(parts), "cell")
    hosts = hosts.select("cell", F.col("tile").alias("host"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("guest"), F.lit(True).alias("is_host"), "fps")

    def compare(table: pa.Table) -> pa.Table:
        own = table["is_host"].to_numpy()
        part = lambda mask: table.filter(pa.array(mask))["fps"].combine_chunks().flatten().to_numpy().view(np.uint64)
        a, b = _forest(part(own), part(~own), radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return hosts.union(sent).groupBy("cell", "host", "guest").applyInArrow(compare, "a long, b long")


def _grouped(hashed: DataFrame, radius: int) -> DataFrame:
    """For each fingerprint its component's ``root`` and ``component_id``, the smallest ``id`` in it."""
    distinct = hashed.groupBy("fp").agg(F.min("id").alias("least"))
    parts = connected_components(link_fingerprints(distinct.select("fp"), radius))
    roots = distinct.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    # read back from storage, so that adaptive execution may split the join at a very large component
    names = staged(roots.groupBy("root").agg(F.min("least").alias("component_id")), "simhash-names")
    return roots.join(names, "root").select("fp", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among all texts reachable over links of at most ``radius`` differing bits,
    the row's own included. Null and wordless texts have fingerprint zero, which links like any other. Rows
    with a null id are kept and name no component; it is null if a component has no other rows.
    """
    hashed = staged(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle, other=("id",)), "simhash")
    named = _grouped(hashed, radius)
    return hashed.join(named, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_representatives(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of near copies, the one with the smallest id; columns unchanged.

    Of rows that repeat an id one is kept, and of a group without ids one row.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), text_col)
    hashed = staged(fingerprints(whole, shingle, text_col, other=("doc", "id", "row")), "simhash")
    named = _grouped(hashed, radius)
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    kept = hashed.join(named, "fp").groupBy("root").agg(first.alias("first")).select("first.row")
    return hashed.join(kept, "row", "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, so that one of each can be kept."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


ship_by_value(__name__)
