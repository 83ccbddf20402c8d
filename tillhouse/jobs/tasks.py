"""Run a job's tasks stage by stage and persist their states, so that a failed run can be resumed.

Scheduling is left to the caller.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse

logger = logging.getLogger(__name__)

DONE, FAILED, PENDING = "ok", "falhou", "pendente"

# Independent tasks, keyed by name. Each task returns the row count of its main table.
Stage = Mapping[str, Callable[[], int]]


class TaskFailed(RuntimeError):
    """A task raised an error, so later stages were not run."""


@dataclass(frozen=True)
class TaskState:
    """A task's status, the run attempt that set it, and its row count or error."""

    state: str = PENDING
    attempt: int = 0
    rows: int | None = None
    error: str | None = None


def task_states(lake: Lakehouse, run_id: str) -> dict[str, TaskState]:
    """Return the stored state of each task in a run, or an empty dict if the run never started."""
    record = lake.journal(f"runs/{run_id}").latest() or {}
    return {name: TaskState(**state) for name, state in record.items()}


def run_stages(
    lake: Lakehouse, run_id: str, stages: Sequence[Stage]
) -> dict[str, TaskState]:
    """Run the stages in order, executing the tasks within each stage concurrently.

    An incomplete run resumes and skips its completed tasks. A completed run starts over to pick up
    newly landed data.
    """
    stored_states = task_states(lake, run_id)
    if all(task.state == DONE for task in stored_states.values()):
        stored_states = {}
    states = {
        name: stored_states.get(name, TaskState()) for stage in stages for name in stage
    }
    attempt = max(task.attempt for task in states.values()) + 1
    journal = lake.journal(f"runs/{run_id}")
    state_lock = threading.Lock()

    def save_state(name: str, state: TaskState) -> None:
        with state_lock:
            states[name] = state
            journal.append({task: asdict(value) for task, value in states.items()})

    def run_task(name: str, task: Callable[[], int]) -> None:
        try:
            row_count = task()
        except Exception as error:
            save_state(
                name,
                TaskState(FAILED, attempt, error=f"{type(error).__name__}: {error}"),
            )
            logger.error("%s: task %s failed: %s", run_id, name, error)
            raise TaskFailed(f"task {name} of run {run_id} failed") from error
        save_state(name, TaskState(DONE, attempt, row_count))
        logger.info("%s: task %s is done, %d rows", run_id, name, row_count)

    for stage in stages:
        remaining_tasks = [
            partial(run_task, name, task)
            for name, task in stage.items()
            if states[name].state != DONE
        ]
        run_concurrently(lake.spark, remaining_tasks)
    return states
