"""Order propensity: predict at a session's first view whether it will convert."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    when,
)

from cartwake.functions.times import timestamp_literal
from cartwake.learning.classifier import Classifier
from cartwake.operators.sessions import first_event_time
from cartwake.operators.staging import is_type, filter_not_null
from cartwake.plans.lineage import materialize
from cartwake.plans.timelines import Running, with_timeline_values
from cartwake.schema import ADD_TO_CART, ORDER, VIEW
from cartwake.sources.warehouse import Warehouse

MODEL = "order_propensity"

# Maps each funnel step to the column counting a user's earlier sessions that reached it.
_HISTORY_COLUMNS = {
    VIEW: "earlier_sessions",
    ADD_TO_CART: "earlier_carts",
    ORDER: "earlier_orders",
}


def session_order_propensity(
    warehouse: Warehouse, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on sessions that start before ``cutoff``, then score and evaluate on the rest."""
    sessions = materialize(build_session_examples(events))
    is_train = col("started_at") < timestamp_literal(cutoff)
    model = Classifier(warehouse, MODEL, _build_features(), "ordered")
    model.fit(sessions.filter(is_train))
    test_df = model.score(sessions.filter(~is_train))
    scored = materialize(test_df.select("session_id", "ordered", "score"))
    model.report(scored)
    return scored


def build_session_examples(events: DataFrame) -> DataFrame:
    """Build the ``ordered`` label and features as of the first view for each session with a view.

    A funnel step enters the user's history at the later of its event time and its session's first
    view. Features use only strictly earlier history, so clock skew cannot cause label leakage.
    """
    view_struct = struct(
        "event_at", coalesce("user_id", lit("")).alias("user_id"), "price"
    )
    sessions = materialize(
        filter_not_null(events, "session_id", "event_at")
        .groupBy("session_id")
        .agg(
            F.min(when(is_type(VIEW), view_struct)).alias("opening"),
            *(first_event_time(step).alias(step) for step in _HISTORY_COLUMNS),
        )
        .filter(isnotnull("opening"))
        .select("session_id", "opening.user_id", "opening.price", *_HISTORY_COLUMNS)
    )
    # Attach the session fields to the first-view row of the user's timeline to avoid a join.
    session = struct("session_id", "price", isnotnull(ORDER).alias("ordered"))
    steps = sessions.withColumns({"opened": col(VIEW), "session": session}).unpivot(
        ["user_id", "opened", "session"],
        list(_HISTORY_COLUMNS),
        "event_type",
        "reached",
    )
    steps = filter_not_null(steps, "reached").select(
        "user_id",
        "event_type",
        greatest("opened", "reached").alias("started_at"),
        when(is_type(VIEW), col("session")).alias("session"),
    )
    counts = {
        name: Running("sum", when(is_type(step), col("copies")), strict=True)
        for step, name in _HISTORY_COLUMNS.items()
    }
    history = with_timeline_values(steps, ["user_id"], "started_at", **counts)
    examples = filter_not_null(history, "session").select(
        "session.*", "user_id", "started_at", *counts
    )
    return examples.fillna(0, list(counts))


def _build_features() -> list[Column]:
    """Return log price, log session count, and past cart and order rates smoothed towards zero."""
    sessions, carts, orders = (col(name) for name in _HISTORY_COLUMNS.values())
    return [
        log("price"),
        log1p(sessions),
        carts / (sessions + 5),
        orders / (sessions + 5),
    ]
