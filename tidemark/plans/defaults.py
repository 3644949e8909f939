"""Default reporting period and task name for queries."""

from datetime import datetime

SINCE = datetime(2024, 10, 1)
RUN_TIME = datetime(2025, 1, 1)
TASK = "refresh"
