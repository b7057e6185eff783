"""Physical plans: filters and projections reach the scan, hot paths stay in the JVM."""

from __future__ import annotations
from fleetline.plans import filters, loads, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df, run: bool = False) -> str:
    """The physical plan with full scan metadata; after a run, the final adaptive plan."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    if run:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_filter_pushes_into_the_scan(spark, tables):
    p = plan(filters.region_filter(spark, str(tables / "sf0.001")))
    assert "PushedFilters: [In(wojewodztwo_kod" in p or "PushedFilters: [IsNotNull(wojewodztwo_kod), In(wojewodztwo_kod" in p
    assert "ReadSchema: struct<id:string,marka:string,model:string,data_pierwszej_rejestracji_w_kraju:date,wojewodztwo_kod:string>" in p


def test_date_range_pushes_into_the_scan(spark, tables):
    p = plan(filters.registration_date_range(spark, str(tables / "sf0.001")))
    assert "GreaterThanOrEqual(data_pierwszej_rejestracji_w_kraju" in p and "LessThanOrEqual(data_pierwszej_rejestracji_w_kraju" in p


def test_report_projection_is_pruned(spark, tables):
    p = plan(reports.trailer_capacity_by_region(spark, str(tables / "sf0.001")))
    assert "ReadSchema: struct<rodzaj_pojazdu:string,dopuszczalna_ladownosc:int,liczba_osi:int,data_wyrejestrowania_pojazdu:date,wojewodztwo_kod:string>" in p


def test_year_end_snapshot_scans_the_register_once(spark, tables):
    assert plan(reports.fleet_snapshot_by_year_end(spark, str(tables / "sf0.001"))).count("FileScan parquet") == 1


def test_whole_rows_are_compared_without_being_shuffled(spark, tables):
    exchanges = [line for line in plan(loads.batch_change_summary(spark, str(tables / "sf0.001"))).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("marka" in line for line in exchanges)
