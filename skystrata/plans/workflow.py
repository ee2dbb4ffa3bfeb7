"""Run dependent Spark jobs sequentially with a per-task timeout, skipping downstream tasks after a failure."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from skystrata.runtime.session import time_limit
from skystrata.schema import (
    BIGINT,
    FAILED,
    SKIPPED,
    SUCCESS,
    TASK_TIMEOUT_SECONDS,
    TASK_RUN_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from skystrata.tables.append import Journal

_ALERT_SCHEMA = build_schema(
    run_id=BIGINT, task_name=TEXT, ended_at=TIMESTAMP, error_message=TEXT
)

logger = logging.getLogger(__name__)


class Workflow:
    """Task runner that logs every attempt to ``task_runs``, the table read by the run audits.

    Retries cannot fix a misconfiguration, so the default is a single retry, and the alert is recorded on the first
    failure rather than after retries are exhausted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        task_limit_seconds: float = TASK_TIMEOUT_SECONDS,
        retries: int = 1,
    ):
        self.spark = spark
        self.task_runs = Journal(spark, f"{path}/task_runs", TASK_RUN_SCHEMA)
        self.alerts = Journal(spark, f"{path}/alerts", _ALERT_SCHEMA)
        self._task_limit_seconds = task_limit_seconds
        self._retries = retries

    def run(
        self, tasks: Mapping[str, Callable[[], object]], trigger_type: str = "MANUAL"
    ) -> dict[str, str]:
        """Run the tasks in the given order and return the final state of each."""
        run_context = {"run_id": _generate_id(), "trigger_type": trigger_type}
        states: dict[str, str] = {}
        for name, task in tasks.items():
            task_context = run_context | {"task_name": name}
            if FAILED in states.values():
                states[name] = self._log(task_context, 1, datetime.now(UTC), SKIPPED)
            else:
                states[name] = self._attempt_until_success(task_context, task)
        return states

    def _attempt_until_success(
        self, task_context: dict, task: Callable[[], object]
    ) -> str:
        for attempt in range(1, self._retries + 2):
            started_at = datetime.now(UTC)
            try:
                with time_limit(self.spark, self._task_limit_seconds):
                    task()
            except Exception as error:
                self._log(
                    task_context,
                    attempt,
                    started_at,
                    FAILED,
                    f"{type(error).__name__}: {error}",
                )
            else:
                return self._log(task_context, attempt, started_at, SUCCESS)
        return FAILED

    def _log(
        self,
        task_context: dict,
        attempt: int,
        started_at: datetime,
        state: str,
        error: str | None = None,
    ) -> str:
        record = task_context | {
            "task_run_id": _generate_id(),
            "attempt": attempt,
            "started_at": started_at,
            "ended_at": datetime.now(UTC),
            "result_state": state,
            "error_message": error,
        }
        self.task_runs.record([record])
        if state == FAILED:
            alert = {name: record[name] for name in _ALERT_SCHEMA.names}
            self.alerts.record([alert], name=f"run-{task_context['run_id']}")
        level = logging.ERROR if state == FAILED else logging.INFO
        logger.log(
            level, "%s, attempt %d: %s", task_context["task_name"], attempt, state
        )
        return state


def _generate_id() -> int:
    return time.time_ns() // 1000
