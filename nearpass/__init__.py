"""Load a daily JSON feed of asteroid close approaches into a versioned warehouse, and analyse it."""

from nearpass.days import DayRange
from nearpass.session import build_session
from nearpass.sources.raw_layer import RawLayer
from nearpass.sources.responses import read_responses
from nearpass.sources.run_log import RunLog
from nearpass.sources.warehouse import Warehouse

__all__ = [
    "DayRange",
    "RawLayer",
    "RunLog",
    "Warehouse",
    "build_session",
    "read_responses",
]
__version__ = "0.1.0"
