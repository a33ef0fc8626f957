"""Persistent history of each card's most recent entries, in arrival order.

Merges are append-only. New entries go to ``card_entries``, and each card that exceeds the history depth gets one
row in ``card_evictions`` recording the arrival key up to which its entries have been evicted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.operators.bloom import BloomFilter
from tillguard.operators.folds import Sum
from tillguard.operators.joins import join_lookup
from tillguard.operators.ordering import HotKeyBlocks
from tillguard.runtime import materialize
from tillguard.sources.requests import validate_requests
from tillguard.sources.store import Store
from tillguard.sources.tables import get_unique_usable_payments

HISTORY_DEPTH = 10_000
ENTRY_COLUMNS = ("card_id", "epoch_s", "amount", "merchant", "received_at")

# When arrival times tie, feed entries sort before requests.
ARRIVAL_ORDER = ("unix_micros(received_at)", "int(source != 'feed')", "source_id")
ARRIVAL_KEY = "struct({} AS micros, {} AS source_no, {} AS source_id)".format(
    *ARRIVAL_ORDER
)


def build_feed_entries(card_txns: DataFrame) -> DataFrame:
    payments = get_unique_usable_payments(card_txns, "received_at")
    return payments.selectExpr(
        "'feed' AS source", "txn_id AS source_id", *ENTRY_COLUMNS
    )


def build_request_entries(requests: DataFrame) -> DataFrame:
    valid_df = validate_requests(requests).filter("error_reason IS NULL")
    return valid_df.selectExpr(
        "'request' AS source", "request_id AS source_id", *ENTRY_COLUMNS
    ).distinct()


def merge_card_history(
    store: Store, entries: DataFrame, depth: int = HISTORY_DEPTH
) -> None:
    """Merge entries into the stored history, keeping the latest ``depth`` entries per card.

    The result depends only on the set of entries ever merged, so merges are idempotent and order-independent.
    Inactive cards are retained. Only cards in ``entries`` are ranked, and only changes are written.
    """
    entries = materialize(entries)
    existing_df, new_df = entries.limit(0), entries
    if store.holds("card_entries"):
        is_active = BloomFilter.of(entries, "card_id", entries.count()).might_contain(
            "card_id"
        )
        existing_df = materialize(read_card_history(store).filter(is_active))
        new_df = materialize(
            _drop_evicted(entries, store).join(
                existing_df, ["source", "source_id"], "left_anti"
            )
        )
    combined_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df.withColumn("is_new", F.lit(False))
    )
    ranked_df = HotKeyBlocks.plan(combined_df, ["card_id"], ARRIVAL_ORDER).scan(
        combined_df, after={"n_later": Sum("1")}
    )
    changes = materialize(
        ranked_df.filter(f"IF(is_new, n_later <= {depth}, n_later = {depth})")
    )
    store.write(
        card_entries=changes.filter(f"n_later < {depth}").select(entries.columns),
        card_evictions=changes.filter(f"n_later = {depth}").selectExpr(
            "card_id", f"{ARRIVAL_KEY} AS evicted_through"
        ),
    )


def read_card_history(store: Store) -> DataFrame:
    """Read every card's history, excluding evicted entries."""
    return _drop_evicted(store.log("card_entries"), store)


def _drop_evicted(entries: DataFrame, store: Store) -> DataFrame:
    evictions = (
        store.log("card_evictions")
        .groupBy("card_id")
        .agg(F.max("evicted_through").alias("evicted_through"))
    )
    joined_df = join_lookup(entries, evictions, ["card_id"], "source_id")
    return joined_df.filter(f"({ARRIVAL_KEY} <= evicted_through) IS NOT TRUE").drop(
        "evicted_through"
    )
