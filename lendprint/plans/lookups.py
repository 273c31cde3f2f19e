"""Daily summary of lookup store fetch sizes and skipped applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.operators.frames import aggregate, join_blocks, project, with_columns
from lendprint.operators.skew import HeavyKeys, skew_join, with_group_totals
from lendprint.scratch import materialize
from lendprint.sources.csv_tables import write_csv_table
from lendprint.sources.lookup_store import STORAGE_KEY, LookupStore
from lendprint.vocabulary import INTERNAL_USER_ID


def summarize_daily_fetches(
    store: LookupStore, target_list: DataFrame, skipped_output: str
) -> DataFrame:
    """Return the fetch size and the applicants skipped for having no device, per decision date.

    Skipped applicants are also written as CSV. Each storage key is read and counted once, even if many dates need it.
    """
    decided = target_list.filter(
        f"user_id != {INTERNAL_USER_ID} AND decided_at IS NOT NULL"
    )
    applicants = materialize(
        project(decided, ["user_id"], {"decided_on": "date(decided_at)"}).distinct(),
        "asked",
    )
    usage = aggregate(
        store.fetch_users(applicants),
        [f"{STORAGE_KEY} AS shelf", "user_id", "device"],
        {"n_own": "count(*)"},
    )
    usage = materialize(usage, "shelf_usage")
    heavy_storage_keys, heavy_users = HeavyKeys.find_each(
        usage, [["shelf"], ["user_id"]]
    )
    usage_with_totals = with_group_totals(
        usage, ["shelf"], {"n_all": "sum(n_own)"}, heavy_storage_keys, "user_id"
    )
    daily_usage = skew_join(
        usage_with_totals, applicants, ["user_id"], heavy_users, "shelf", "inner"
    )
    daily_key_counts = aggregate(
        daily_usage, ["decided_on", "shelf", "device", "n_all"], {"n_own": "sum(n_own)"}
    )
    count_aggs = {
        "n_devices": "count(device)",
        "n_events": "sum(n_all)",
        "n_own_events": "sum(n_own)",
    }

    skipped = applicants.join(
        usage.filter("device IS NOT NULL").select("user_id").distinct(),
        "user_id",
        "left_anti",
    )
    skipped_aggs = {"skipped_users": "sort_array(collect_list(user_id))"}
    daily_metrics = [
        aggregate(daily_key_counts, ["decided_on"], count_aggs),
        aggregate(
            write_csv_table(skipped, skipped_output), ["decided_on"], skipped_aggs
        ),
    ]
    summary = join_blocks(
        aggregate(applicants, ["decided_on"], {"n_users": "count(*)"}),
        daily_metrics,
        "decided_on",
    )
    return with_columns(
        summary.fillna(0), {"skipped_users": "coalesce(skipped_users, array())"}
    )
