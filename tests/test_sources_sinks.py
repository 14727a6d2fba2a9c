"""CSV, table and catalog sources and sinks: round trips, header checks,
all-or-nothing bulk loads and the listing of lines that fail to parse."""

from __future__ import annotations

import pytest
from compare import same_multiset
from edge_rows import edge_raw
from pyspark.sql import types as T

from tripstar.operators.transforms import apply_mapping
from tripstar.schemas import LOCATION_DIM_SCHEMA
from tripstar.session import fresh_name
from tripstar.sources import sinks
from tripstar.sources.csvfiles import load_errors
from tripstar.sources.tables import scan_csv

# A made-up zone list with a non-numeric id, a short line and a quoted comma.
BAD_LOCATIONS = (
    "location_id,borough,zone,service_zone\n"
    "1,North,Old Harbour,Core\n"
    "x2,North,Mill Row,Core\n"
    "3,South\n"
    '4,South,"Pier, East",Outer\n'
)


def _write(path, text):
    path.write_text(text)
    return str(path)


def test_csv_round_trip(spark, scratch):
    raw = edge_raw(spark)
    sinks.sink_csv(raw, f"{scratch}/trips")
    back = scan_csv(spark, f"{scratch}/trips", raw.schema)
    assert same_multiset([tuple(r) for r in back.collect()], [tuple(r) for r in raw.collect()])[0]


def test_csv_header_is_checked_against_the_schema(spark, tmp_path):
    path = _write(tmp_path / "zones.csv", "borough,location_id,zone,service_zone\nNorth,1,Old Harbour,Core\n")
    with pytest.raises(Exception):
        scan_csv(spark, path, LOCATION_DIM_SCHEMA).collect()


def test_bulk_copy_is_all_or_nothing(spark, tmp_path):
    table = fresh_name("zones")
    sinks.recreate_table(spark, table, LOCATION_DIM_SCHEMA, ("location_id",))
    with pytest.raises(Exception):
        sinks.copy_csv(spark, table, _write(tmp_path / "bad.csv", BAD_LOCATIONS), LOCATION_DIM_SCHEMA)
    assert spark.table(table).count() == 0
    good = _write(tmp_path / "good.csv", "location_id,borough,zone,service_zone\n1,North,Old Harbour,Core\n")
    sinks.copy_csv(spark, table, good, LOCATION_DIM_SCHEMA)
    assert spark.table(table).count() == 1


def test_load_errors_lists_bad_lines_only(spark, tmp_path):
    errors, parsed = load_errors(spark, _write(tmp_path / "bad.csv", BAD_LOCATIONS), LOCATION_DIM_SCHEMA)
    got = sorted(r.raw_line for r in errors.collect())
    parsed.unpersist()
    assert got == ["3,South", "x2,North,Mill Row,Core"]


def test_append_table_creates_then_appends(spark):
    table = fresh_name("appended")
    rows = edge_raw(spark)
    sinks.append_table(rows, table)
    sinks.append_table(rows, table)
    assert spark.table(table).count() == 2 * rows.count()


def test_apply_mapping_checks_source_types(spark):
    raw = edge_raw(spark)
    mapped = apply_mapping(raw, [("vendorid", "bigint", "vendor_id", "int"), ("fare_amount", "double", "fare", "float")])
    assert mapped.schema == T.StructType(
        [T.StructField("vendor_id", T.IntegerType()), T.StructField("fare", T.FloatType())]
    )
    with pytest.raises(TypeError):
        apply_mapping(raw, [("vendorid", "double", "vendor_id", "int")])


def test_register_source_infers_and_registers(spark, tmp_path):
    from tripstar.sources.catalog import register_source

    folder = tmp_path / "landing" / "day=1"
    folder.mkdir(parents=True)
    # Made-up delivery: a header with a byte-order mark and mixed case.
    (folder / "rides.csv").write_text(
        "\ufeffVendorID,trip_distance,store_and_fwd_flag\n1,2.5,N\n2,0.75,Y\n", encoding="utf-8"
    )
    table = fresh_name("landed")
    registered = register_source(spark, str(tmp_path / "landing"), table)
    assert [(f.name, f.dataType.simpleString()) for f in registered.schema.fields] == [
        ("vendorid", "int"), ("trip_distance", "double"), ("store_and_fwd_flag", "string")
    ]
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, 2.5, "N"), (2, 0.75, "Y")]
