from dataclasses import replace

import pytest

from skystrata.plans import evolution
from skystrata.plans.gate import SchemaDriftGate
from skystrata.plans.silver import SilverTable
from skystrata.reports.star import FACT_TABLE
from skystrata.schema import INT, SOURCE_FIELDS, TEXT, Field
from skystrata.tables.keyed import MergeReport
from skystrata.tables.versioned import TableSet
from tests.builders import ABSENT, make_message, make_messages_df
from tests.comparing import collect_rows

YEAR = Field("YEAR", "flight_year", INT)
RENAMED_FIELDS = {"DEP_DELAY_NEW": ABSENT, "DELAY": "30"}


@pytest.fixture
def silver(spark, tmp_path):
    return SilverTable(spark, str(tmp_path / "silver"))


@pytest.fixture
def gold(spark, tmp_path):
    return TableSet(spark, str(tmp_path / "gold"))


def make_message_for_day(day, **members):
    return make_message(
        day, minute=day * 24 * 60, OP_CARRIER_FL_NUM=str(day), **members
    )


def test_breaking_drift_is_blocked_until_mapping_is_fixed(
    spark, tmp_path, silver, gold
):
    gate = SchemaDriftGate(silver, str(tmp_path / "drift"))
    gate.admit(
        make_messages_df(
            spark,
            make_message_for_day(0),
            make_message_for_day(1, YEAR=2025),
            make_message_for_day(2, **RENAMED_FIELDS),
        ),
        "first",
    )
    for _ in range(2):
        SchemaDriftGate(silver, gate.records.path).admit(
            make_messages_df(spark, make_message_for_day(3)), "second"
        )

    drift_results = gate.records.table("verdicts").orderBy("enqueue_date").collect()
    assert [row.verdict for row in drift_results] == [
        "none",
        "additive",
        "breaking",
        "none",
    ]
    assert [(row.messages, row.propagated) for row in drift_results] == [
        (1, True),
        (1, True),
        (1, False),
        (1, False),
    ]
    alerts = collect_rows(gate.records.table("alerts"), "new_fields", "missing_fields")
    assert alerts == [("DELAY", "DEP_DELAY_NEW"), ("YEAR", "")]
    assert collect_rows(silver.read(), "flight_num") == [(0,), (1,)]
    assert collect_rows(gate.held_messages(), "eh_offset") == [(2,), (3,)]

    assert gate.replay({"DEP_DELAY_NEW": "DELAY"}, {}, gold) == MergeReport(inserted=2)
    assert collect_rows(gold.table(FACT_TABLE), "flight_num", "dep_delay_minutes") == [
        (0, 0),
        (1, 0),
        (2, 30),
        (3, 0),
    ]
    assert (
        collect_rows(gate.records.table("alerts"), "new_fields", "missing_fields")
        == alerts
    )
    assert gate.held_messages().isEmpty()


def test_replay_stops_at_first_day_with_unresolved_breaking_drift(
    spark, tmp_path, silver, gold
):
    gate = SchemaDriftGate(silver, str(tmp_path / "drift"))
    gate.admit(
        make_messages_df(
            spark,
            make_message_for_day(0, **RENAMED_FIELDS),
            make_message_for_day(1, DISTANCE="308 mi"),
            make_message_for_day(2),
        )
    )
    gate.replay({"DEP_DELAY_NEW": "DELAY"}, {}, gold)
    replays = collect_rows(gate.records.table("replays"), "enqueue_date", "released")
    assert [(enqueue_date.day, released) for enqueue_date, released in replays] == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert collect_rows(gate.held_messages(), "eh_offset") == [(1,), (2,)]
    versions = silver.version(), gold.version()
    assert gate.replay({"DEP_DELAY_NEW": "DELAY"}, {}, gold) == MergeReport()
    assert (silver.version(), gold.version()) == versions


@pytest.mark.parametrize(("fill_stored", "stored_year"), [(False, None), (True, 2024)])
def test_added_field_propagates_to_gold_without_rebuild(
    spark, silver, gold, fill_stored, stored_year
):
    silver.merge_messages(
        make_messages_df(
            spark, make_message_for_day(0), make_message_for_day(1, YEAR=2024)
        )
    )
    messages_df = make_messages_df(
        spark,
        make_message_for_day(1, YEAR=2024),
        make_message_for_day(2, YEAR="2025"),
        make_message_for_day(3, YEAR="soon"),
    )
    evolution.add_silver_field(messages_df, YEAR, silver, gold, fill_stored=fill_stored)
    years = collect_rows(gold.table(FACT_TABLE), "flight_num", "flight_year")
    assert years == [(0, None), (1, stored_year), (2, 2025), (3, None)]
    assert SilverTable(spark, silver.path).fields == (*SOURCE_FIELDS, YEAR)


def test_rejects_new_field_missing_from_all_events(spark, silver, gold):
    with pytest.raises(ValueError, match="no incoming event carries YEAR"):
        evolution.add_silver_field(
            make_messages_df(
                spark,
                make_message_for_day(0, NOTE="YEAR"),
                make_message_for_day(1, YEAR=None),
            ),
            YEAR,
            silver,
            gold,
        )
    assert silver.fields == SOURCE_FIELDS


def test_reprocessing_corrects_rows_without_restoring_stale_versions(
    spark, silver, gold
):
    stale_message = make_message(1, minute=0, OP_CARRIER_FL_NUM="2", **RENAMED_FIELDS)
    messages_df = make_messages_df(
        spark,
        make_message_for_day(0, CANCELLED=True, **RENAMED_FIELDS),
        stale_message,
        make_message_for_day(2, DEP_DELAY_NEW="5"),
    )
    silver.merge_messages(messages_df)
    fields = evolution.remap_fields(
        silver.fields, {"DEP_DELAY_NEW": "DELAY"}, {"CANCELLED": {"true": "1"}}
    )
    evolution.reprocess(messages_df, fields, silver, gold)
    assert collect_rows(
        gold.table(FACT_TABLE), "flight_num", "dep_delay_minutes", "cancelled"
    ) == [(0, 30, 1), (2, 5, 0)]
    assert (
        evolution.remap_fields(silver.fields, {"DEP_DELAY_NEW": "DELAY"}, {}) == fields
    )


def test_rejects_invalid_mappings(spark, silver, gold):
    retyped_fields = [replace(field, data_type=TEXT) for field in SOURCE_FIELDS]
    with pytest.raises(ValueError, match="changes the Silver schema"):
        evolution.reprocess(make_messages_df(spark), retyped_fields, silver, gold)
    with pytest.raises(ValueError, match="rebuild Silver instead"):
        evolution.reprocess(
            make_messages_df(spark),
            evolution.remap_fields(SOURCE_FIELDS, {"ORIGIN": "FROM"}, {}),
            silver,
            gold,
        )
    with pytest.raises(ValueError, match="not source fields"):
        evolution.remap_fields(SOURCE_FIELDS, {"UNHEARD_OF": "OTHER"}, {})
    with pytest.raises(ValueError, match="drops or retypes"):
        silver.set_fields(SOURCE_FIELDS[:-1])
    for conflicting_field in (
        Field("YEAR", "Month_Num"),
        Field("origin", "other_origin"),
        Field("PAYLOAD", "cargo"),
    ):
        with pytest.raises(ValueError, match="same name"):
            silver.set_fields([*SOURCE_FIELDS, conflicting_field])
    with pytest.raises(ValueError, match="cannot be column names"):
        silver.set_fields([*SOURCE_FIELDS, Field("YEAR", "flight year")])
    assert silver.version().number == 0
