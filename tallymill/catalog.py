"""Registry of the jobs that can be run from the command line."""

from collections.abc import Callable
from types import ModuleType

from tallymill.incremental.audience import StoredRunningAverage
from tallymill.incremental.manufacturing import StoredDefectLedger
from tallymill.incremental.orders import (
    StoredChannelSales,
    StoredOrderHistory,
    StoredOrderItems,
)
from tallymill.incremental.ratings import StoredRatings
from tallymill.incremental.weblog import StoredDailyShares, StoredRequests
from tallymill.models import jobs as models
from tallymill.plans.audience import jobs as audience
from tallymill.plans.bookstore import jobs as bookstore
from tallymill.plans.manufacturing import jobs as manufacturing
from tallymill.plans.orders import jobs as orders
from tallymill.plans.profiling import jobs as profiling
from tallymill.plans.ratings import jobs as ratings
from tallymill.plans.texts import jobs as texts
from tallymill.plans.weblog import jobs as weblog
from tallymill.streaming.audience import LiveUserTimeSpent
from tallymill.streaming.manufacturing import LiveComplaintMatches, LiveDefectRates
from tallymill.streaming.orders import LiveOrderItems
from tallymill.streaming.ratings import LiveRatingHistogram
from tallymill.streaming.weblog import LiveMethodShares, LiveTrafficWindows

_JOB_MODULES = (
    manufacturing,
    weblog,
    orders,
    ratings,
    audience,
    bookstore,
    texts,
    profiling,
    models,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Collect public functions defined in `modules`. Each takes a session and returns a DataFrame."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if getattr(job, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


BATCH_JOBS = discover_jobs(*_JOB_MODULES)

STORED_JOBS = {
    "access_log_load": StoredRequests,
    "api_daily_share_refresh": StoredDailyShares,
    "ratings_upsert": StoredRatings,
    "order_items_upsert": StoredOrderItems,
    "channel_sales_refresh": StoredChannelSales,
    "order_change_history": StoredOrderHistory,
    "defect_ledger_incremental": StoredDefectLedger,
    "running_avg_backfill": StoredRunningAverage,
    "stream_api_method_share": LiveMethodShares,
    "stream_traffic_windows": LiveTrafficWindows,
    "stream_rating_histogram": LiveRatingHistogram,
    "stream_order_items": LiveOrderItems,
    "stream_defect_rates": LiveDefectRates,
    "stream_complaint_matches": LiveComplaintMatches,
    "stream_user_time_spent": LiveUserTimeSpent,
}
