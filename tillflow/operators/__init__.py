"""General operators the jobs are written in.

Each is a composition of built-in DataFrame operations, so Catalyst plans
it and it runs in whole-stage generated code on the executors.
"""

from tillflow.operators.dedup import keep_first, keep_last
from tillflow.operators.ranking import global_rank_and_running_sum

__all__ = ["global_rank_and_running_sum", "keep_first", "keep_last"]
