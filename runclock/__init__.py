"""Profile Spark applications by breaking down each run's wall-clock time from its event log.

Build a ``Profile`` from log lines and ``Settings``, then pass it to the functions in
``runclock.operators`` and ``runclock.models``. ``runclock.plans`` has built-in reports and jobs,
and ``runclock.streaming`` updates results incrementally as lines arrive.
"""

from runclock.operators.breakdown import breakdown_by_mode, runtime_breakdown
from runclock.plans.inputs import Inputs
from runclock.profile import EventLog, Profile
from runclock.session import build_session
from runclock.sources.baseline import baseline_from_mapping
from runclock.sources.log_files import read_log_files
from runclock.sources.scratch import scratch_scope
from runclock.sources.settings import Settings

__all__ = [
    "EventLog",
    "Inputs",
    "Profile",
    "Settings",
    "baseline_from_mapping",
    "breakdown_by_mode",
    "build_session",
    "read_log_files",
    "runtime_breakdown",
    "scratch_scope",
]
