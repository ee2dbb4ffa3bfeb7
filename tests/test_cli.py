"""End-to-end tests of operational CLI workflows."""

import csv
import shlex

import pytest

from skystrata.cli import main
from skystrata.plans.gold import open_route_mart
from skystrata.schema import SILVER_SCHEMA
from skystrata.sources.hub import FolderHub
from skystrata.tables.keyed import open_keyed_table
from skystrata.tables.versioned import VersionedTable
from tests.builders import (
    ABSENT,
    append_parquet_file,
    make_event,
    flight,
    make_message,
    make_messages_df,
)
from tests.comparing import collect_rows


class CliRunner:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.root = base_dir / "lake"
        self.hub = base_dir / "hub"
        self._answers = 0

    def run(self, command, status=0):
        arguments = shlex.split(
            command.format(hub=f"--hub {self.hub}", root=f"--root {self.root}")
        )
        assert main(arguments, self.spark) == status

    def ask(self, statement):
        self._answers += 1
        output = self.folder / f"answer-{self._answers}"
        self.run(f'sql "{statement}" {{root}} --output {output}')
        return collect_rows(self.spark.read.parquet(str(output)))

    def deliver(self, *messages):
        FolderHub(self.spark, str(self.hub)).deliver(
            make_messages_df(self.spark, *messages)
        )


@pytest.fixture
def console(spark, tmp_path):
    return CliRunner(spark, tmp_path)


def test_pipeline_from_csv_export_to_reports_and_health_checks(console):
    export_path = console.folder / "export.csv"
    records = [
        make_event(OP_CARRIER_FL_NUM=number, DEP_DELAY_NEW=10 * number, _row_num=ABSENT)
        for number in (1, 2, 3)
    ]
    with export_path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [records[0], *(record.values() for record in records)]
        )

    console.run("refresh {root} {hub}", status=1)
    console.run("health {root}", status=1)
    console.run(f"check-exports --exports {export_path}")
    console.run(f"publish {{root}} {{hub}} --exports {export_path}")
    console.run("refresh {root} {hub} --trigger SCHEDULED")
    console.run("health {root}")
    for command in (
        "reports",
        "mart",
        "cluster --files 2",
        "compact",
        "cohorts",
        "monitor --year 2025",
    ):
        console.run(command + " {root}")

    assert console.ask("SELECT * FROM top_carriers_by_delay") == [("ZZ", 20.0, 3)]
    assert console.ask(
        "SELECT failed_attempts FROM workflow_incidents WHERE recovered_at IS NOT NULL"
    ) == [(2,)]
    assert collect_rows(
        open_route_mart(console.spark, f"{console.root}/route_mart").read()
    ) == [("AAA", "BBB", 3, 14, 3, 0, 60)]

    console.run("probe {hub}")
    console.run("refresh {root} {hub}")
    assert console.ask("SELECT row_num FROM quarantine") == [
        (f"BAD_00{number}",) for number in (1, 2, 3, 4)
    ]
    assert console.ask("SELECT count(*) AS flights FROM fact_flights") == [(3,)]
    console.run("health {root}", status=1)

    console.run("adopt-expectation short_delay 'dep_delay_new < \"25\"' {root}")
    console.run(f"load {{root}} {{hub}} --exports {export_path}")
    trace_df = VersionedTable(console.spark, f"{console.root}/trace").read()
    assert collect_rows(trace_df, "row_num", "fate") == [
        (2, "updated"),
        (3, "updated"),
        (4, "quarantined"),
    ]
    assert console.ask("SELECT flight_num FROM fact_flights") == [(1,), (2,)]


def test_mapping_changes_persist_across_refreshes_and_replays(console):
    def make_drifted_message(offset):
        return make_message(
            offset,
            OP_CARRIER_FL_NUM=offset,
            YEAR=2025,
            DEP_DELAY_NEW=ABSENT,
            DELAY=7,
            CANCELLED=False,
        )

    fact_query = (
        "SELECT flight_num, flight_year, dep_delay_minutes, cancelled FROM fact_flights"
    )
    console.deliver(make_drifted_message(1))
    console.run("ingest {root} {hub}")
    console.run("gate {root}", status=1)
    assert console.ask("SELECT * FROM silver") == []

    console.run("replay {root} --rename DEP_DELAY_NEW DELAY", status=1)
    console.run("remap {root} --spelling CANCELLED false 0 --since 2025-11-01")
    console.run("replay {root}")
    console.run("gate {root}")
    console.run("adopt-field YEAR flight_year int {root}")
    console.deliver(make_drifted_message(2))
    console.run("refresh {root} {hub}")
    assert console.ask(fact_query) == [(1, 2025, 7, 0), (2, 2025, 7, 0)]

    console.run("rebuild {root}")
    console.run("gold {root}")
    assert console.ask(fact_query) == [(1, 2025, 7, 0), (2, 2025, 7, 0)]


def test_backfill_and_repair_after_init_from_snapshot(console):
    snapshot_path = append_parquet_file(
        console.folder / "snapshot", [flight(1), flight(1, month_num=7)], SILVER_SCHEMA
    )
    console.run(f"init {{root}} --snapshot {snapshot_path}")
    console.run(f"init {{root}} --snapshot {snapshot_path}", status=1)
    console.deliver(
        *(
            make_message(num, OP_CARRIER_FL_NUM=num, DEST=dest)
            for num, dest in [(2, "BBB"), (3, None), (4, "BBB")]
        )
    )
    console.run("ingest {root} {hub}")

    console.run("backfill {root} --start 2025-11-01 --end 2025-11-01T00:04")
    console.run("repair {root}")
    assert console.ask("SELECT flight_num FROM silver WHERE month_num = 3") == [
        (1,),
        (2,),
        (3,),
    ]
    for command in (
        "merge",
        "gold",
        "train cancellation",
        f"score cancellation --flights {snapshot_path}",
    ):
        console.run(command + " {root}")
    assert console.ask("SELECT count(*) AS flights FROM fact_flights") == [(5,)]


def test_resume_without_checkpoint_ingests_no_duplicates(console):
    console.deliver(make_message(0), make_message(1))
    console.run("ingest {root} {hub}")
    (console.root / "checkpoints" / "bronze").rename(console.folder / "lost")
    console.deliver(make_message(2))
    console.run("ingest {root} {hub} --resume")
    console.deliver(make_message(1), make_message(3))
    console.run("ingest {root} {hub}")
    assert console.ask("SELECT eh_offset FROM bronze_raw") == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize(
    "view", ["carrier-figures", "hourly-quality", "send-sessions", "resends"]
)
def test_compacted_live_view_preserves_rows_and_accepts_updates(console, view):
    def update_view(*messages):
        console.deliver(*messages)
        console.run(f"live {view} {{root}} {{hub}}")

    update_view(make_message(0), make_message(1, DEST=None, _row_num=7))
    update_view(make_message(2, _row_num=7))
    tables = [
        open_keyed_table(console.spark, str(log_dir.parent))
        for log_dir in console.root.glob("live/*/*/versions")
    ]
    snapshots = [collect_rows(table.read()) for table in tables]
    assert tables and all(table.version().superseded for table in tables)

    console.run("compact {root}")
    assert not any(table.version().superseded for table in tables)
    assert [collect_rows(table.read()) for table in tables] == snapshots

    update_view(make_message(3, DEP_DELAY_NEW=99), make_message(4, DEST=None))
    for table, snapshot in zip(tables, snapshots):
        keys = collect_rows(table.read(), *table.key)
        assert len(set(keys)) == len(keys)
        assert collect_rows(table.read()) != snapshot


def test_live_views_and_named_queries_print_results(console, data_root, capsys):
    console.deliver(make_message(0))
    console.run("live busy-routes {root} {hub}")
    assert "BBB" in capsys.readouterr().out
    console.run("live delay-alerts {root} {hub}")
    assert "threshold_minutes" in capsys.readouterr().out
    console.run('sql "SELECT * FROM no_such_table" {root}', status=1)
    console.run(f"query weekday_delay_pattern --data {data_root}/sf0.001")
    assert "Wednesday" in capsys.readouterr().out
