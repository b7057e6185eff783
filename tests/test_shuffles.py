"""Jobs that change few vehicles don't move the rest of the register between tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetline import storage
from fleetline.operators.merge import upsert, without_keys
from fleetline.plans import fleet, loads
from fleetline.schemas import KEY, register_schema
from fleetline.sources.tables import read_table

VEHICLES = 3000


@pytest.fixture
def shuffled(spark):
    """Counts the rows that a query shuffles, with joins that don't depend on how small test tables are."""
    options = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in options}
    for k, v in options.items():
        spark.conf.set(k, v)

    def count(df) -> int:
        again = df.select("*")
        again.collect()
        nodes, rows = [again._jdf.queryExecution().executedPlan()], 0
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Exchange":
                rows += node.metrics().apply("shuffleRecordsWritten").value()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        return rows

    yield count
    for k, v in before.items():
        spark.conf.set(k, v)


def stored(spark, ids, marka="A"):
    """A stored register of made-up vehicles."""
    path = f"{storage.new_job_dir(spark, 'test_shuffles')}/vehicles"
    own = {KEY: F.col("id").cast("string"), "marka": F.lit(marka), "wojewodztwo_kod": F.lit("02")}
    spark.range(*ids).select(*[own.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in register_schema()]).write.parquet(path)
    return spark.read.parquet(path)


def test_history_moves_only_vehicles_with_landed_lines(spark, shuffled):
    line = '{"id":"7","attributes":{"marka":"B"}}'
    path = f"{storage.new_job_dir(spark, 'test_shuffles')}/lines"
    spark.sql(f"select 1L line_id, 1L batch_id, date'2026-09-01' run_date, date'2026-08-25' window_to, '{line}' line").write.parquet(path)
    history = fleet.version_history(stored(spark, (VEHICLES,)), spark.read.parquet(path))
    assert shuffled(history) < VEHICLES / 10
    assert history.count() == VEHICLES + 1
    assert [(r.version_no, r.marka) for r in history.where("id = '7'").orderBy("version_no").collect()] == [(1, "A"), (2, "B")]


def test_a_dated_register_is_read_from_history_written_in_place(spark, tables, shuffled, monkeypatch):
    folder, written = str(tables / "sf0.001"), []
    parts = fleet._version_parts
    monkeypatch.setattr(fleet, "_version_parts", lambda *given: written.extend(parts(*given)) or tuple(written))
    assert fleet.register_as_of(spark, folder).count() >= read_table(spark, folder, "vehicle_register").count()
    with_lines, rest = written
    # vehicles without lines go from the scan to the writer; only the keys of lines are shuffled, for the filter
    assert shuffled(rest) <= read_table(spark, folder, "vehicle_lines").count()
    assert rest.count() > with_lines.count()


def test_corrections_are_found_with_one_sort_of_the_lines(spark, tables, shuffled):
    plan = loads.correction_audit(spark, str(tables / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Sort [") == 1


def test_filter_never_hides_a_match(spark):
    keys, rest = stored(spark, (0, VEHICLES, 3)), [str(i) for i in range(VEHICLES) if i % 3]
    assert sorted(r.id for r in without_keys(stored(spark, (VEHICLES,)), keys).collect()) == sorted(rest)
    assert upsert(stored(spark, (VEHICLES,)), keys, stored=True).count() == VEHICLES
