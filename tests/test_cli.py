"""End-to-end CLI tests, from downloads to reports, using synthetic feeds."""

import json

import pytest

from spokehouse import cli
from spokehouse.catalog import QUERIES
from spokehouse.schemas import STATION_FACTS, STATION_HISTORY
from tests.helpers import assert_matches_sql, day, make_df

FEEDS = {
    "communes": [{"code": "75056", "nom": "Paris"}, {"code": "44109", "nom": "Nantes"}],
    "paris": [
        {
            "stationcode": "1",
            "code_insee_commune": "75056",
            "numdocksavailable": 31,
            "capacity": 35,
        }
    ],
    "nantes": [{"number": 1, "contract_name": "nantes", "available_bike_stands": "5"}],
}


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a helper that runs a CLI command, asserts its exit code and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, status=0):
        assert cli.main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


def test_download_load_and_report(command, warehouse, tmp_path):
    fetch_args = []
    for feed, records in FEEDS.items():
        (tmp_path / feed).write_text(json.dumps(records))
        fetch_args += ["--fetch", feed, (tmp_path / feed).as_uri()]
    table_args = ["--tables", warehouse.location]
    load_args = ["load", "--raw", tmp_path / "raw", *table_args]

    assert "loaded" in command(*load_args, *fetch_args, "--all-days")
    assert "stopped at cities" in command(*load_args, "--date", day(0), status=1)
    assert "|Paris |31" in command("report", *table_args)
    assert "Paris" not in command("report", *table_args, "--cities", "NANTES")
    assert "|35" in command(
        "sql", "SELECT max(CAPACITTY) FROM DIM_STATION", *table_args
    )


def test_backfills_imported_history_and_preserves_averages_after_rollup(
    spark, command, warehouse, tmp_path
):
    table_args = ["--tables", warehouse.location]

    def import_table(table, columns, rows, status=0):
        make_df(spark, columns, rows).write.parquet(str(tmp_path / table))
        return command("import", table, tmp_path / table, *table_args, status=status)

    # Exports from other databases use their own column name casing and store dates as strings.
    city_schema = dict.fromkeys(
        ["ID", "NAME", "NB_INHABITANTS", "CREATED_DATE"], "string"
    )
    statement_schema = dict.fromkeys(
        ["STATION_ID", "BICYCLE_DOCKS_AVAILABLE", "BICYCLE_AVAILABLE"], "string"
    )
    statement_schema |= {"LAST_STATEMENT_DATE": "date", "CREATED_DATE": "string"}
    station = {
        "id": "PARIS-1",
        "code": "1",
        "city_code": "75056",
        "created_date": day(0),
    }
    import_table(
        "CONSOLIDATE_CITY", city_schema, [("75056", "Paris", "9", str(day(0)))]
    )
    import_table("station_history", STATION_HISTORY.columns, [station])
    import_table(
        "statement_history",
        statement_schema,
        [("PARIS-1", "1", str(n), None, str(day(n))) for n in (0, 1, 2, 40)],
    )
    orphan = ("PARIS-1", "75056", 1, 1, None, day(0))
    assert "unknown station_id" in import_table(
        "station_facts", STATION_FACTS.columns, [orphan], status=1
    )

    command("backfill", *table_args, "--since", day(2))
    assert warehouse.table(STATION_FACTS).days() == [day(2), day(40)]
    command("backfill", *table_args)
    assert "3 day(s)" in command("roll-up", *table_args)
    assert "|10.75" in command("report", *table_args)


def test_queries_can_be_listed_and_run(spark, command, odd_dir, tmp_path):
    assert [line.split()[0] for line in command("list").splitlines()] == list(QUERIES)
    command("run", "city_capacity", "--data", odd_dir, "--output", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), QUERIES["city_capacity"], odd_dir
    )
