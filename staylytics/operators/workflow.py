"""Desk workflow state: the latest payload per step of each front-desk hand-off thread.

Events are ordered by ``(ts, event_id)``, never by arrival.  A workflow's latest check-out is
its *cut*: events of the stay steps (assignment, checkin, invoice, room_charge, payment)
ordered before the cut are cleared; booking, search, service, cancel and checkout survive.

A workflow can carry a very large share of all events, so nothing here windows over a
workflow's events: the latest event per (workflow, step) is an aggregate (combined map-side),
and the cut is applied to that small per-workflow table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAY_STEPS = ("assignment", "checkin", "invoice", "room_charge", "payment")
STATE_COLUMNS = ["workflow_id", "step", "event_id", "ts", "booking_id", "assignment_id", "invoice_id", "payload"]


def latest_per_step(events: DataFrame) -> DataFrame:
    """Latest event per (workflow_id, lower-cased step), over distinct events."""
    ev = events.select(
        "workflow_id", F.lower(F.trim(F.col("step"))).alias("step"), "event_id", "ts", "booking_id",
        "assignment_id", "invoice_id", "payload")
    latest = F.max(F.struct("ts", "event_id", "booking_id", "assignment_id", "invoice_id", "payload")).alias("e")
    return ev.groupBy("workflow_id", "step").agg(latest).select(
        "workflow_id", "step", "e.ts", "e.event_id", "e.booking_id", "e.assignment_id", "e.invoice_id", "e.payload")


def apply_checkout_cut(latest: DataFrame) -> DataFrame:
    """Drop stay steps whose latest event is ordered before the workflow's latest checkout.

    The cut is a window over ``latest``, which holds at most one row per step name of a
    workflow, so the window's groups stay small however busy the workflow is.
    """
    per_workflow = Window.partitionBy("workflow_id")
    cut = F.max(F.when(F.col("step") == "checkout", F.struct(F.col("ts"), F.col("event_id")))).over(per_workflow)
    own = F.struct(F.col("ts"), F.col("event_id"))
    cleared = F.col("step").isin(*STAY_STEPS) & F.col("_cut").isNotNull() & (own < F.col("_cut"))
    return latest.withColumn("_cut", cut).where(~cleared).drop("_cut")


def workflow_state(events: DataFrame) -> DataFrame:
    """One row per workflow and surviving step, holding that step's latest surviving event.

    Redelivered events (same ``event_id``) are identical rows, so they cannot change a maximum
    and need no separate de-duplication pass.
    """
    return apply_checkout_cut(latest_per_step(events)).select(*STATE_COLUMNS)


WORKFLOW_STATE_SQL = """
WITH e AS (SELECT DISTINCT workflow_id, lower(trim(step)) AS step, event_id, ts, booking_id, assignment_id,
                  invoice_id, payload FROM workflow_events),
cut AS (SELECT workflow_id, max((ts, event_id)) AS c FROM e WHERE step = 'checkout' GROUP BY workflow_id),
s AS (SELECT e.* FROM e LEFT JOIN cut ON cut.workflow_id = e.workflow_id
      WHERE NOT (e.step IN ('assignment', 'checkin', 'invoice', 'room_charge', 'payment')
                 AND cut.c IS NOT NULL AND (e.ts, e.event_id) < cut.c)),
r AS (SELECT *, row_number() OVER (PARTITION BY workflow_id, step ORDER BY ts DESC, event_id DESC) AS rn FROM s)
SELECT workflow_id, step, event_id, ts, booking_id, assignment_id, invoice_id, payload FROM r WHERE rn = 1
"""


def status_from_latest(latest: DataFrame) -> DataFrame:
    """Open step, check-out gate and last event time per workflow, from the latest event per
    (workflow, step).  ``last_ts`` covers every step, including those the cut clears."""
    def pick(step: str, field: str):
        return F.max(F.when(F.col("step") == step, F.col(field)))

    def present(step: str):
        return F.max(F.when(F.col("step") == step, F.lit(1)))

    with_last = latest.withColumn("_last_ts", F.max("ts").over(Window.partitionBy("workflow_id")))
    piv = apply_checkout_cut(with_last).groupBy("workflow_id").agg(
        pick("assignment", "assignment_id").alias("_pp"),
        pick("booking", "booking_id").alias("_dp"),
        pick("room_charge", "invoice_id").alias("_rc"),
        pick("invoice", "invoice_id").alias("_inv"),
        present("payment").alias("_has_pay"),
        pick("payment", "invoice_id").alias("_pay_inv"),
        F.max("_last_ts").alias("last_ts"),
    )
    charge = F.coalesce(F.col("_rc"), F.col("_inv"))
    open_step = (
        F.when(F.col("_pp").isNotNull(), F.concat(F.lit("PP "), F.col("_pp").cast("string")))
        .when(F.col("_dp").isNotNull(), F.concat(F.lit("DP "), F.col("_dp").cast("string")))
    )
    gate = (
        F.when(charge.isNull(), "no_invoice")
        .when(F.col("_has_pay").isNull(), "no_payment")
        .when(~F.col("_pay_inv").eqNullSafe(charge), "payment_for_other_invoice")
        .otherwise("ok")
    )
    return piv.select("workflow_id", open_step.alias("open_step"), gate.alias("gate"), "last_ts")


def workflow_status(events: DataFrame) -> DataFrame:
    """Per workflow: 'PP <assignment>' / 'DP <booking>' open step, the check-out gate and last_ts.

    The events are aggregated once; everything after works on the per-step table.
    """
    return status_from_latest(latest_per_step(events))


WORKFLOW_STATUS_SQL = f"""
WITH st AS ({WORKFLOW_STATE_SQL}),
w AS (SELECT workflow_id, max(ts) AS last_ts FROM workflow_events GROUP BY workflow_id),
p AS (SELECT workflow_id,
        max(CASE WHEN step = 'assignment' THEN assignment_id END) AS pp,
        max(CASE WHEN step = 'booking' THEN booking_id END) AS dp,
        COALESCE(max(CASE WHEN step = 'room_charge' THEN invoice_id END),
                 max(CASE WHEN step = 'invoice' THEN invoice_id END)) AS charge,
        max(CASE WHEN step = 'payment' THEN 1 END) AS has_pay,
        max(CASE WHEN step = 'payment' THEN invoice_id END) AS pay_inv
      FROM st GROUP BY workflow_id)
SELECT w.workflow_id,
  CASE WHEN p.pp IS NOT NULL THEN 'PP ' || CAST(p.pp AS VARCHAR)
       WHEN p.dp IS NOT NULL THEN 'DP ' || CAST(p.dp AS VARCHAR) END AS open_step,
  CASE WHEN p.charge IS NULL THEN 'no_invoice' WHEN p.has_pay IS NULL THEN 'no_payment'
       WHEN p.pay_inv IS DISTINCT FROM p.charge THEN 'payment_for_other_invoice' ELSE 'ok' END AS gate,
  w.last_ts
FROM w LEFT JOIN p ON p.workflow_id = w.workflow_id
"""
