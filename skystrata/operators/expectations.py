"""Named row-level data quality rules that route rows to the valid output or to quarantine."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skystrata.functions.sql import column_map, quoted


@dataclass(frozen=True)
class Expectations:
    """Named SQL conditions, and the quarantine reason for rows that fail any of them."""

    rules: Mapping[str, str]
    reason: str

    def met(self, rule: str) -> str:
        """Return the SQL predicate for one rule. Null counts as a failure, so every row is valid or quarantined."""
        return f"coalesce({self.rules[rule]}, false)"

    def all_met(self) -> str:
        return f"({' AND '.join(map(self.met, self.rules))})"

    def valid(self, df: DataFrame) -> DataFrame:
        return df.where(self.all_met())

    def quarantined(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail any rule, with the quarantine reason and timestamp."""
        quarantine_columns = column_map(
            quarantine_reason=quoted(self.reason), quarantine_ts="current_timestamp()"
        )
        return df.where(f"NOT {self.all_met()}").withColumns(quarantine_columns)


# Structural checks only: empty or non-numeric strings are not null, so they pass.
BRONZE_EXPECTATIONS = Expectations(
    rules={
        "month_not_null": "month_num IS NOT NULL",
        "origin_not_null": "origin IS NOT NULL",
        "dest_not_null": "dest IS NOT NULL",
    },
    reason="Failed bronze validation: null MONTH, ORIGIN, or DEST",
)
IS_VALID = BRONZE_EXPECTATIONS.all_met()

# Monitored but not enforced, to show how many more rows requiring day_of_month would quarantine.
PROPOSED_EXPECTATIONS = Expectations(
    rules={
        **BRONZE_EXPECTATIONS.rules,
        "day_of_month_not_null": "day_of_month IS NOT NULL",
    },
    reason="Failed bronze validation: null MONTH, DAY_OF_MONTH, ORIGIN, or DEST",
)
