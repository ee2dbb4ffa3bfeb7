import pytest

from skystrata.operators.layout import compute_file_stats
from skystrata.plans import gold
from skystrata.plans.silver import SilverTable
from skystrata.reports.pack import REPORT_PACK
from skystrata.reports.star import FACT_TABLE, dim_airport, dim_date, fact_flights
from skystrata.schema import FACT_COLUMNS
from skystrata.sources.datasets import SILVER_FLIGHTS
from skystrata.tables.versioned import TableSet
from tests.builders import flight, flights_of, make_lineage
from tests.comparing import ReadCounter, collect_rows


def test_dim_airport_uses_latest_id_and_name_from_origin_or_dest(spark):
    flights_df = flights_of(
        spark,
        flight(1, origin_city_name="Old Alby", **make_lineage(0)),
        flight(
            2,
            origin_code="",
            dest_code="AAA",
            dest_airport_id=11,
            dest_city_name="Alby",
            **make_lineage(1),
        ),
        flight(3, origin_airport_id=None, origin_city_name="", **make_lineage(2)),
    )
    assert collect_rows(dim_airport(flights_df)) == [
        ("", 10, None),
        ("AAA", 11, "Alby"),
        ("BBB", 20, None),
    ]


def test_dim_airport_orders_by_time_partition_and_offset_without_overflow(spark):
    newer_and_older = {
        "time": (
            make_lineage(0, minute=1e-6 / 60),
            make_lineage(2**63 - 1, minute=0, partition=1),
        ),
        "partition": (
            make_lineage(0, minute=0, partition=1),
            make_lineage(2**63 - 1, minute=0),
        ),
        "offset": (
            make_lineage(2**63 - 1, minute=0),
            make_lineage(2**63 - 2, minute=0),
        ),
    }
    rows = [
        flight(origin_code=code, origin_airport_id=airport_id, **lineage)
        for code, pair in newer_and_older.items()
        for airport_id, lineage in enumerate(pair)
    ]
    airports_df = dim_airport(flights_of(spark, *rows)).where("airport_code != 'BBB'")
    assert dict(
        collect_rows(airports_df, "airport_code", "airport_id")
    ) == dict.fromkeys(newer_and_older, 0)


def test_dim_date_uses_most_frequent_valid_weekday(spark):
    weekdays = {1: [3, 3, 2, 9, 9, 9], 2: [5, 4], 30: [None, 0], None: [1]}
    rows = [
        flight(month_num=2, day_of_month=day, day_of_week=weekday)
        for day, values in weekdays.items()
        for weekday in values
    ]
    assert collect_rows(dim_date(flights_of(spark, *rows))) == [
        (2, 1, 3, "Wednesday"),
        (2, 2, 4, "Thursday"),
        (2, 30, None, "Unknown"),
    ]


def test_refresh_overwrites_star_schema_and_registers_tables(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path / "silver"))
    star_tables = TableSet(spark, str(tmp_path / "gold"))
    for carrier in ("YY", "XX"):
        silver.rebuild(
            flights_of(
                spark, flight(1, carrier_code=carrier), flight(2, carrier_code=None)
            )
        )
        gold.refresh_star(silver, star_tables)
    assert collect_rows(spark.table("dim_carrier")) == [("XX",)]
    join_query = """
        SELECT flight_num, day_name, airport_id FROM fact_flights
        JOIN dim_date USING (month_num, day_of_month) JOIN dim_airport ON airport_code = dest_code
    """
    assert collect_rows(spark.sql(join_query)) == [(1, "Friday", 20), (2, "Friday", 20)]


def test_refresh_scans_silver_once_and_preserves_clustering(spark, tmp_path):
    silver = SilverTable(spark, str(tmp_path / "silver"))
    star_tables = TableSet(spark, str(tmp_path / "gold"))
    silver.rebuild(
        flights_of(
            spark, *(flight(number, month_num=1 + number % 4) for number in range(200))
        )
    )
    read_counter = ReadCounter(silver.read())
    silver.read = lambda _version: read_counter.rows
    gold.refresh_star(silver, star_tables)
    gold.cluster_fact(star_tables.table(FACT_TABLE), star_tables, ["month_num"], 4)
    gold.refresh_star(silver, star_tables)

    assert read_counter.rows_read == 2 * 200
    assert star_tables.table(FACT_TABLE).columns == list(FACT_COLUMNS)
    file_stats_df = compute_file_stats(star_tables.table(FACT_TABLE), ["month_num"])
    assert collect_rows(file_stats_df, "min_month_num", "max_month_num") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_report_pack_scans_fact_table_four_times(spark, tmp_path):
    read_counter = ReadCounter(fact_flights(flights_of(spark, *map(flight, range(50)))))
    gold.publish_reports(read_counter.rows, TableSet(spark, str(tmp_path)))
    assert read_counter.rows_read == 4 * 50


def test_publishes_empty_reports(spark, tmp_path):
    report_tables = TableSet(spark, str(tmp_path))
    summary_df = gold.publish_reports(
        fact_flights(flights_of(spark, flight())), report_tables
    )
    assert set(report_tables.read()) == set(REPORT_PACK)
    assert {("route_delay_jumps", 0, None), ("top_routes_by_volume", 1, 1.0)} < set(
        collect_rows(summary_df)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("files", [16, 40])
def test_clustering_balances_files_and_enables_data_skipping_on_both_columns(
    spark, data_root, tmp_path, scale, files
):
    fact_df = fact_flights(SILVER_FLIGHTS.read(spark, f"{data_root}/{scale}"))
    columns = ["month_num", "origin_code"]
    file_stats = gold.cluster_fact(
        fact_df, TableSet(spark, str(tmp_path)), columns, files
    ).collect()

    assert len(file_stats) == files
    assert sum(file.row_count for file in file_stats) == fact_df.count()
    assert max(file.row_count for file in file_stats) <= 2 * fact_df.count() / files
    for column in columns:
        values = [value for (value,) in collect_rows(fact_df.select(column).distinct())]
        needs_scan = [
            file[f"min_{column}"] <= value <= file[f"max_{column}"]
            for file in file_stats
            for value in values
        ]
        assert sum(needs_scan) / len(needs_scan) <= 0.6


def test_clustering_balances_files_with_skewed_keys(spark, tmp_path):
    fact_df = fact_flights(flights_of(spark, *map(flight, range(1600))))
    file_stats = gold.cluster_fact(
        fact_df, TableSet(spark, str(tmp_path)), ["month_num", "origin_code"], 16
    ).collect()
    assert len(file_stats) == 16
    assert max(file.row_count for file in file_stats) <= 200
