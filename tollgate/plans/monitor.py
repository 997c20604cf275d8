"""Operations reports computed from the control logs.

Every report is a DataFrame over the run log (one row per run and stage), the quarantine and
waiting batch logs (current state of each batch), the file-control table and the registry. The
evaluation instant ``now`` is an argument, never the wall clock, so a report can be recomputed.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.clock import NOW, TODAY, ts_literal
from tollgate.functions.labels import compact_count, seconds_between, short_age
from tollgate.session import table

PIPE = ["source_id", "table_name"]
# Rows per extract batch when a run is cut into load batches.
EXTRACT_BATCH_ROWS = 100_000
# Share of quarantined rows above which a pipeline is paused, in percent.
PAUSE_RATE_PCT = 5.0
# Pending waiting batches above which the backlog alert fires.
WAITING_BACKLOG_LIMIT = 20
STALE_NOTE = "[reconciled: process exited mid-run]"


def _ts(value: datetime) -> F.Column:
    return F.lit(ts_literal(value)).cast("timestamp")


def _stage_state(stage: str) -> F.Column:
    is_stage = F.col("stage") == stage
    return (
        F.when(F.count_if(is_stage) == 0, F.lit(None).cast("string"))
        .when(F.count_if(is_stage & (F.col("status") == "failed")) > 0, F.lit("failed"))
        .when(F.count_if(is_stage & (F.col("status") == "running")) > 0, F.lit("running"))
        .otherwise(F.lit("success"))
    )


def _overall(a: F.Column, b: F.Column) -> F.Column:
    return (
        F.when((a == "failed") | (b == "failed"), F.lit("failed"))
        .when((a == "running") | (b == "running"), F.lit("running"))
        .otherwise(F.lit("success"))
    )


def rollup_runs(run_log: DataFrame) -> DataFrame:
    """One row per run: stage states, overall status, duration, summed counts, batches, first error."""
    agg = run_log.groupBy("run_id").agg(
        F.max("source_id").alias("source_id"),
        F.max("table_name").alias("table_name"),
        F.max("triggered_by").alias("triggered_by"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        _stage_state("EXTRACT").alias("extract_state"),
        _stage_state("PRODUCTION").alias("transform_state"),
        F.sum(F.when(F.col("stage") == "EXTRACT", F.col("rows_processed"))).alias("rows_processed"),
        F.sum("rows_to_production").alias("rows_to_production"),
        F.sum("rows_to_waiting").alias("rows_to_waiting"),
        F.sum("rows_quarantined").alias("rows_quarantined"),
        F.min("error_message").alias("error_message"),
        F.max("id").alias("last_id"),
    )
    return agg.select(
        "run_id",
        "source_id",
        "table_name",
        "triggered_by",
        "started_at",
        "ended_at",
        seconds_between(F.col("ended_at"), F.col("started_at")).cast("decimal(12,2)").alias("duration_s"),
        "extract_state",
        "transform_state",
        _overall(F.col("extract_state"), F.col("transform_state")).alias("status"),
        "rows_processed",
        "rows_to_production",
        "rows_to_waiting",
        "rows_quarantined",
        F.coalesce(F.ceil(F.col("rows_processed") / F.lit(EXTRACT_BATCH_ROWS)), F.lit(0)).cast("bigint").alias(
            "extract_batches"
        ),
        "error_message",
        "last_id",
    )


def run_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Collapse the run log to one row per run."""
    return rollup_runs(table(spark, base, "run_log")).drop("last_id")


def recent_runs(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """The ``n`` most recent runs by their latest log id, newest first (a top-k report)."""
    top = rollup_runs(table(spark, base, "run_log")).orderBy(F.desc("last_id")).limit(n)
    w = Window.orderBy(F.desc("last_id"))
    return top.select(
        F.row_number().over(w).alias("rank"), "run_id", "last_id", "status", "rows_to_production"
    )


def _dot(stage: str) -> F.Column:
    is_stage = F.col("stage") == stage
    return (
        F.when(F.count_if(is_stage & (F.col("status") == "failed")) > 0, F.lit("crit"))
        .when(F.count_if(is_stage & (F.col("status") == "running")) > 0, F.lit("run"))
        .when(F.count_if(is_stage & (F.col("status") == "success")) > 0, F.lit("ok"))
        .when(F.count_if(is_stage) > 0, F.lit("warn"))
        .otherwise(F.lit("idle"))
    )


def latest_runs(run_log: DataFrame) -> DataFrame:
    """Per pipeline, the run id of its log row with the largest id."""
    return (
        run_log.filter(F.col("source_id").isNotNull())
        .groupBy(*PIPE)
        .agg(F.max_by("run_id", "id").alias("run_id"))
    )


def stage_state(run_log: DataFrame) -> DataFrame:
    """Per pipeline, each stage of its most recent run folded to crit, run, ok, warn or idle."""
    rows = run_log.filter(F.col("source_id").isNotNull())
    latest = latest_runs(run_log)
    return (
        rows.join(latest, on=PIPE + ["run_id"], how="left_semi")
        .groupBy(*PIPE)
        .agg(
            F.max("run_id").alias("run_id"),
            _dot("EXTRACT").alias("extract_dot"),
            _dot("PRODUCTION").alias("production_dot"),
            F.min("error_message").alias("error_message"),
        )
    )


def latest_stage_state(spark: SparkSession, base: str) -> DataFrame:
    """Per pipeline, each stage of its most recent run folded to crit, run, ok, warn or idle."""
    return stage_state(table(spark, base, "run_log"))


def successes(run_log: DataFrame) -> DataFrame:
    """Per pipeline, the end of its latest successful log row."""
    return (
        run_log.filter(
            (F.col("status") == "success") & F.col("ended_at").isNotNull() & F.col("source_id").isNotNull()
        )
        .groupBy(*PIPE)
        .agg(F.max("ended_at").alias("last_ok"))
    )


def last_success(spark: SparkSession, base: str) -> DataFrame:
    """Per pipeline, the end time of its latest successful run-log row."""
    return successes(table(spark, base, "run_log"))


def totals_24h(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """Rows to production, quarantine and waiting in the last 24 h against the 24 h before."""
    rl = table(spark, base, "run_log").filter((F.col("stage") == "PRODUCTION") & (F.col("status") == "success"))
    n = _ts(now)
    last = F.col("ended_at") > n - F.expr("INTERVAL 24 HOURS")
    prev = (F.col("ended_at") > n - F.expr("INTERVAL 48 HOURS")) & (F.col("ended_at") <= n - F.expr("INTERVAL 24 HOURS"))

    def total(cond: F.Column, c: str) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("bigint")

    agg = rl.agg(
        total(last, "rows_to_production").alias("prod_24h"),
        total(prev, "rows_to_production").alias("prod_prev_24h"),
        total(last, "rows_quarantined").alias("qtn_24h"),
        total(last, "rows_to_waiting").alias("wait_24h"),
    )
    s = F.col("prod_24h") + F.col("qtn_24h") + F.col("wait_24h")
    return agg.select(
        "prod_24h",
        "prod_prev_24h",
        "qtn_24h",
        "wait_24h",
        F.when(
            F.col("prod_prev_24h") != 0,
            (F.col("prod_24h") - F.col("prod_prev_24h")).cast("double") / F.col("prod_prev_24h") * 100,
        ).alias("delta_pct"),
        F.when(s == 0, F.lit(0.0)).otherwise(F.col("qtn_24h").cast("double") / s * 100).alias("qtn_rate"),
    )


def hour_edges(spark: SparkSession, now: datetime = NOW, n: int = 16) -> DataFrame:
    """The ``n`` hourly edges ending at ``now`` truncated to the hour, oldest first, with index k."""
    last = now.replace(minute=0, second=0, microsecond=0)
    first = last - timedelta(hours=n - 1)
    return spark.range(n).select(
        F.col("id").cast("int").alias("k"),
        (_ts(first) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("edge"),
    )


def hourly_buckets(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """Sixteen hourly buckets of rows to production, quarantine and waiting, zero-filled."""
    rl = table(spark, base, "run_log").filter(
        (F.col("stage") == "PRODUCTION")
        & (F.col("status") == "success")
        & (F.col("ended_at") > _ts(now) - F.expr("INTERVAL 16 HOURS"))
    )
    per_hour = rl.groupBy(F.date_trunc("hour", "ended_at").alias("edge")).agg(
        F.sum(F.coalesce("rows_to_production", F.lit(0))).alias("prod"),
        F.sum(F.coalesce("rows_quarantined", F.lit(0))).alias("qtn"),
        F.sum(F.coalesce("rows_to_waiting", F.lit(0))).alias("wait"),
    )
    edges = hour_edges(spark, now)
    j = edges.join(per_hour, on="edge", how="left")
    prod = F.coalesce("prod", F.lit(0)).cast("bigint")
    qtn = F.coalesce("qtn", F.lit(0)).cast("bigint")
    wait = F.coalesce("wait", F.lit(0)).cast("bigint")
    s = prod + qtn + wait
    return j.select(
        "edge",
        prod.alias("prod"),
        qtn.alias("qtn"),
        wait.alias("wait"),
        F.when(s == 0, F.lit(0.0)).otherwise(F.round(qtn.cast("double") / s * 100, 2)).alias("qtn_rate"),
    ).orderBy("edge")


def pending_at_edges(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """At each of the sixteen hourly edges, the waiting batches pending at that moment.

    Each candidate batch emits the indices of the edges it was pending at (at most sixteen), so the
    count is a grouped sum rather than a join of every batch with every edge.
    """
    n = 16
    last = now.replace(minute=0, second=0, microsecond=0)
    first = last - timedelta(hours=n - 1)
    wb = table(spark, base, "wbatch_log").filter(
        (F.col("status") == "pending") | (F.col("resolved_at") > _ts(now) - F.expr("INTERVAL 16 HOURS"))
    )

    def hours_from_first(c: F.Column) -> F.Column:
        return seconds_between(c, _ts(first)) / 3600.0

    k_lo = F.greatest(F.ceil(hours_from_first(F.col("created_at"))), F.lit(0))
    k_hi = F.when(F.col("resolved_at").isNull(), F.lit(n - 1)).otherwise(
        F.least(F.ceil(hours_from_first(F.col("resolved_at"))) - 1, F.lit(n - 1))
    )
    ks = wb.select(k_lo.cast("int").alias("lo"), k_hi.cast("int").alias("hi")).filter(F.col("lo") <= F.col("hi"))
    counts = ks.select(F.explode(F.sequence("lo", "hi")).alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("pending"))
    return (
        hour_edges(spark, now, n)
        .join(counts, on="k", how="left")
        .select("edge", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"))
        .orderBy("edge")
    )


def reconcile_stale(run_log: DataFrame, now: datetime = NOW, grace_seconds: int = 15) -> DataFrame:
    """New state of run-log rows still ``running`` from a process that is gone."""
    stale = (F.col("status") == "running") & (F.col("started_at") < _ts(now) - F.make_dt_interval(secs=F.lit(grace_seconds)))
    return run_log.filter(stale).select(
        "id",
        "run_id",
        F.lit("failed").alias("status"),
        _ts(now).alias("ended_at"),
        F.concat_ws(" ", F.col("error_message"), F.lit(STALE_NOTE)).alias("error_message"),
    )


def stale_run_reconcile(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """Run-log rows left running by a process that is gone, as the failed rows that replace them."""
    return reconcile_stale(table(spark, base, "run_log"), now)


def _node(state: F.Column) -> F.Column:
    return F.when(state == "success", F.lit("done")).otherwise(state)


def lineage_state(spark: SparkSession, base: str) -> DataFrame:
    """Where each pipeline's newest run stands across the lineage nodes."""
    rl = table(spark, base, "run_log")
    runs = rollup_runs(rl)
    latest = latest_runs(rl)
    wb = table(spark, base, "wbatch_log").filter((F.col("status") == "pending") & (F.col("row_count") > 0))
    qb = table(spark, base, "qbatch_log").filter((F.col("resolution_status") == "open") & (F.col("row_count") > 0))
    wpipes = wb.select(*PIPE).distinct().withColumn("_w", F.lit(True))
    qpipes = qb.select(*PIPE).distinct().withColumn("_q", F.lit(True))
    j = (
        latest.join(runs.drop("source_id", "table_name"), on="run_id", how="left")
        .join(wpipes, on=PIPE, how="left")
        .join(qpipes, on=PIPE, how="left")
    )
    ext = _node(F.col("extract_state"))
    tr = _node(F.col("transform_state"))

    def follow(s: F.Column) -> F.Column:
        return F.when(s == "done", F.lit("done")).when(s == "running", F.lit("running"))

    return j.select(
        *PIPE,
        F.lit("done").alias("source"),
        ext.alias("extract"),
        follow(ext).alias("staging"),
        tr.alias("transform"),
        follow(tr).alias("production"),
        F.when(F.col("_w") | (F.col("rows_to_waiting") > 0), F.lit("done")).alias("waiting"),
        F.when(F.col("_q") | (F.col("rows_quarantined") > 0), F.lit("done")).alias("quarantine"),
    )


def orphan_files(spark: SparkSession, base: str) -> DataFrame:
    """File-control rows of pipelines that never had an extract run."""
    extracts = table(spark, base, "run_log").filter(F.col("stage") == "EXTRACT").select(*PIPE)
    return table(spark, base, "landed_files").join(extracts, on=PIPE, how="left_anti").select(
        "file_id", "source_id", "table_name", "processing_status", "row_count", "landing_timestamp"
    )


def quarantine_rates(run_log: DataFrame) -> DataFrame:
    """Daily quarantine rate per pipeline from transform runs (q / processed)."""
    agg = (
        run_log.filter(F.col("stage") == "PRODUCTION")
        .groupBy(*PIPE, F.to_date("started_at").alias("run_date"))
        .agg(F.sum("rows_quarantined").alias("quarantined"), F.sum("rows_processed").alias("processed"))
    )
    rate = F.when(
        F.col("processed") != 0, F.round(F.col("quarantined").cast("double") * 100 / F.col("processed"), 2)
    )
    return agg.select(
        *PIPE,
        "run_date",
        "quarantined",
        "processed",
        rate.alias("rate_pct"),
        F.coalesce(rate > PAUSE_RATE_PCT, F.lit(False)).alias("pause"),
    )


def quarantine_rate_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily quarantine rate per pipeline from its transform runs, flagging days above the pause line."""
    return quarantine_rates(table(spark, base, "run_log"))


def quality_scorecard(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """Per source: pass share of processed rows, open quarantine and its age, most failing column."""
    rl = table(spark, base, "run_log")
    qb = table(spark, base, "qbatch_log")
    runs = (
        rl.filter((F.col("stage") == "PRODUCTION") & (F.col("status") == "success"))
        .groupBy("source_id")
        .agg(
            F.sum("rows_processed").alias("processed"),
            F.sum(F.coalesce("rows_to_production", F.lit(0)) + F.coalesce("rows_to_waiting", F.lit(0))).alias("passed"),
        )
    )
    is_open = F.col("resolution_status") == "open"
    backlog = qb.groupBy("source_id").agg(
        F.sum(F.when(is_open, F.col("row_count"))).alias("open_rows"),
        F.min(F.when(is_open, F.col("created_at"))).alias("oldest_open"),
    )
    cols = (
        qb.filter(F.col("reason").contains(":"))
        .groupBy("source_id", F.substring_index("reason", ":", -1).alias("col"))
        .agg(F.sum("row_count").alias("n"))
        .groupBy("source_id")
        .agg(F.min_by("col", F.struct((-F.col("n")).alias("neg"), F.col("col"))).alias("top_column"))
    )
    ids = rl.select("source_id").union(qb.select("source_id")).filter(F.col("source_id").isNotNull()).distinct()
    j = ids.join(runs, "source_id", "left").join(backlog, "source_id", "left").join(cols, "source_id", "left")
    return j.select(
        "source_id",
        "processed",
        F.when(F.col("processed") != 0, F.round(F.col("passed").cast("double") * 100 / F.col("processed"), 2)).alias(
            "pass_pct"
        ),
        "open_rows",
        (seconds_between(_ts(now), F.col("oldest_open")) / 3600).cast("decimal(12,2)").alias("oldest_open_hours"),
        "top_column",
    )


def health_summary(spark: SparkSession, base: str, day: date = TODAY) -> DataFrame:
    """One day's run log pivoted to a per-pipeline health line."""
    rl = table(spark, base, "run_log").filter(F.to_date("started_at") == F.lit(day))

    def status_of(stage: str) -> F.Column:
        return F.max(F.when(F.col("stage") == stage, F.col("status")))

    return rl.groupBy(*PIPE).agg(
        status_of("EXTRACT").alias("extract_status"),
        status_of("STAGING").alias("staging_status"),
        status_of("PRODUCTION").alias("production_status"),
        status_of("BUSINESS").alias("business_status"),
        F.max("ended_at").alias("last_run_end"),
        F.sum("rows_to_production").alias("rows_to_production"),
        F.sum("rows_to_waiting").alias("rows_to_waiting"),
        F.sum("rows_quarantined").alias("total_quarantined"),
    )


def backlog(qbatch_log: DataFrame, wbatch_log: DataFrame) -> DataFrame:
    """Per pipeline: open quarantine and pending waiting rows, batches, oldest pending batch."""
    q = (
        qbatch_log.filter(F.col("resolution_status") == "open")
        .groupBy(*PIPE)
        .agg(F.sum("row_count").alias("qtn_rows"), F.count(F.lit(1)).alias("qtn_batches"))
    )
    w = (
        wbatch_log.filter(F.col("status") == "pending")
        .groupBy(*PIPE)
        .agg(
            F.sum("row_count").alias("wait_rows"),
            F.count(F.lit(1)).alias("wait_batches"),
            F.min("created_at").alias("wait_oldest"),
        )
    )
    j = q.join(w, on=PIPE, how="full")

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select(*PIPE, zero("qtn_rows"), zero("qtn_batches"), zero("wait_rows"), zero("wait_batches"), "wait_oldest")


def backlog_by_table(spark: SparkSession, base: str) -> DataFrame:
    """Per pipeline, open quarantine and pending waiting rows and batches, and the oldest pending batch."""
    return backlog(table(spark, base, "qbatch_log"), table(spark, base, "wbatch_log"))


def open_quarantine_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Open quarantine reasons per pipeline ranked by rows held (1 = most rows).

    The ranking runs over the grouped result, whose size is bounded by pipelines × reasons.
    """
    g = (
        table(spark, base, "qbatch_log")
        .filter(F.col("resolution_status") == "open")
        .groupBy(*PIPE, "reason")
        .agg(F.sum("row_count").alias("rows"), F.count(F.lit(1)).alias("batches"))
    )
    w = Window.orderBy(F.desc("rows"), "source_id", "table_name", "reason")
    return g.withColumn("rank", F.row_number().over(w))


def waiting_stats(spark: SparkSession, base: str, source_id: int | None = None, table_name: str | None = None) -> DataFrame:
    """The pending waiting backlog in one row."""
    wb = table(spark, base, "wbatch_log").filter(F.col("status") == "pending")
    if source_id is not None:
        wb = wb.filter(F.col("source_id") == source_id)
    if table_name is not None:
        wb = wb.filter(F.col("table_name") == table_name)
    return wb.agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows"),
        F.min("created_at").alias("oldest"),
        F.count_distinct("source_id").alias("sources"),
    )


def quarantine_stats(spark: SparkSession, base: str) -> DataFrame:
    """Open quarantine in one row."""
    qb = table(spark, base, "qbatch_log").filter(F.col("resolution_status") == "open")
    return qb.agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows"),
        F.min("created_at").alias("oldest"),
        F.count_distinct("reason").alias("reasons"),
    )


def health_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Every registered pipeline with its latest stage dots, last success and backlog rows."""
    reg = table(spark, base, "table_registry")
    rl = table(spark, base, "run_log")
    dots = stage_state(rl)
    ok = successes(rl)
    bl = backlog(table(spark, base, "qbatch_log"), table(spark, base, "wbatch_log"))
    j = (
        reg.select(*PIPE, "load_type", "status")
        .join(dots, on=PIPE, how="left")
        .join(ok, on=PIPE, how="left")
        .join(bl.select(*PIPE, "qtn_rows", "wait_rows"), on=PIPE, how="left")
    )
    ext = F.coalesce(F.col("extract_dot"), F.lit("idle"))
    prod = F.coalesce(F.col("production_dot"), F.lit("idle"))
    return j.select(
        *PIPE,
        "load_type",
        ext.alias("extract"),
        F.when(ext.isin("ok", "run", "crit"), ext).otherwise(F.lit("idle")).alias("staging"),
        prod.alias("production"),
        "last_ok",
        F.coalesce("qtn_rows", F.lit(0)).cast("bigint").alias("qtn_rows"),
        F.coalesce("wait_rows", F.lit(0)).cast("bigint").alias("wait_rows"),
        F.when((ext == "crit") | (prod == "crit"), F.lit("fail"))
        .when((ext == "run") | (prod == "run"), F.lit("run"))
        .otherwise(F.lit(""))
        .alias("row_state"),
        F.col("status").alias("registry_status"),
        "error_message",
    )


def deck_health(spark: SparkSession, base: str) -> DataFrame:
    """Every registered pipeline with its latest stage dots, last success and backlog rows."""
    return health_overlay(spark, base).drop("registry_status", "error_message")


def deck_kpis(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """Headline numbers of the operations view in one row."""
    h = health_overlay(spark, base).select(
        F.lit(True).alias("_pipe"), "registry_status", "row_state", F.lit(None).cast("timestamp").alias("created_at")
    )
    w = table(spark, base, "wbatch_log").filter(F.col("status") == "pending").select(
        F.lit(False).alias("_pipe"), F.lit(None).cast("string").alias("registry_status"),
        F.lit(None).cast("string").alias("row_state"), "created_at",
    )
    agg = h.unionByName(w).agg(
        F.count_if(F.col("_pipe")).alias("total"),
        F.count_if(F.col("registry_status") == "ACTIVE").alias("active"),
        F.count_if(F.col("row_state") == "run").alias("running"),
        F.count_if(F.col("row_state") == "fail").alias("failed"),
        F.count_if(~F.col("_pipe")).alias("pending_batches"),
        F.min("created_at").alias("oldest"),
    )
    return agg.select(
        "total",
        "active",
        "running",
        "failed",
        F.greatest(F.col("total") - F.col("running") - F.col("failed"), F.lit(0)).cast("bigint").alias("idle"),
        "pending_batches",
        short_age(seconds_between(_ts(now), F.col("oldest"))).alias("oldest_wait_age"),
    )


def alert_feed(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """Failed pipelines, open quarantine, stale waiting backlog — or one all-clear item."""
    h = health_overlay(spark, base)
    crit = h.filter(F.col("row_state") == "fail").select(
        F.lit("crit").alias("kind"),
        F.concat(F.lit("Run failed — "), F.col("source_id").cast("string"), F.lit(" / "), F.col("table_name")).alias(
            "title"
        ),
        F.concat(
            F.coalesce(F.col("error_message"), F.lit("no error message")),
            F.lit(" · no auto-retry — DE action required"),
        ).alias("meta"),
        F.lit(1).alias("_order"),
    )
    bl = backlog(table(spark, base, "qbatch_log"), table(spark, base, "wbatch_log"))
    warn = bl.filter(F.col("qtn_batches") > 0).select(
        F.lit("warn").alias("kind"),
        F.concat(
            F.lit("Quarantine open — "), F.col("source_id").cast("string"), F.lit(" / "), F.col("table_name")
        ).alias("title"),
        F.concat(
            F.col("qtn_rows").cast("string"),
            F.lit(" row(s) held · "),
            F.col("qtn_batches").cast("string"),
            F.lit(" batch(es)"),
        ).alias("meta"),
        F.lit(2).alias("_order"),
    )
    stale = bl.filter(F.col("wait_oldest") < _ts(now) - F.expr("INTERVAL 24 HOURS")).agg(
        F.sum("wait_batches").alias("n"), F.min("wait_oldest").alias("oldest")
    )
    info = stale.filter(F.col("n").isNotNull()).select(
        F.lit("info").alias("kind"),
        F.concat(F.lit("Waiting backlog — "), F.col("n").cast("string"), F.lit(" batch(es) pending > 24h")).alias(
            "title"
        ),
        F.concat(F.lit("oldest "), short_age(seconds_between(_ts(now), F.col("oldest"))), F.lit(" ago")).alias("meta"),
        F.lit(3).alias("_order"),
    )
    items = crit.unionByName(warn).unionByName(info)
    clear = (
        items.agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == 0)
        .select(
            F.lit("info").alias("kind"),
            F.lit("All clear").alias("title"),
            F.lit("no failures · no open quarantine · no stale waiting batches").alias("meta"),
            F.lit(4).alias("_order"),
        )
    )
    return items.unionByName(clear).orderBy("_order", "title").drop("_order")


def freshness(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    reg = table(spark, base, "table_registry").filter(F.col("max_delay_minutes").isNotNull())
    ok = successes(table(spark, base, "run_log"))
    j = reg.select(*PIPE, "max_delay_minutes").join(ok, on=PIPE, how="left")
    delay = F.floor(seconds_between(_ts(now), F.col("last_ok")) / 60).cast("bigint")
    return j.select(
        *PIPE,
        "max_delay_minutes",
        "last_ok",
        delay.alias("delay_minutes"),
        F.when(F.col("last_ok").isNull(), F.lit(True)).otherwise(delay > F.col("max_delay_minutes")).alias("breach"),
    )


def freshness_sla(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """Age of each pipeline's last successful load against its freshness limit."""
    return freshness(spark, base, now)


def sla_adherence(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """Every load of each pipeline against its freshness limit, the awaited one last, with the share on time so far.

    A load is expected within the limit after the one before it, so the first one has no expectation.
    """
    limits = table(spark, base, "table_registry").filter("max_delay_minutes is not null").select(*PIPE, "max_delay_minutes")
    done = table(spark, base, "run_log").filter("stage = 'PRODUCTION' and status = 'success' and ended_at is not null")
    done = done.select(*PIPE, F.col("ended_at").cast("timestamp").alias("completed_at")).distinct()
    loads = limits.join(done, PIPE).union(limits.withColumn("completed_at", F.lit(None).cast("timestamp")))
    order = Window.partitionBy(*PIPE).orderBy(F.col("completed_at").asc_nulls_last())
    expected = F.lag("completed_at").over(order) + F.make_dt_interval(mins=F.col("max_delay_minutes"))
    rows = loads.withColumn("load_no", F.row_number().over(order).cast("bigint")).withColumn("expected_at", expected)
    overdue = F.when((F.col("expected_at") < _ts(now)) | (F.col("load_no") == 1), True)
    breach = F.when(F.col("completed_at").isNull(), overdue).otherwise(F.col("completed_at") > F.col("expected_at"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_time = F.count_if(~F.col("breach")).over(so_far) * 100.0 / F.nullif(F.count("breach").over(so_far), F.lit(0))
    return rows.withColumn("breach", breach).select(
        *PIPE, "load_no", "completed_at", "expected_at", "breach", on_time.cast("double").alias("adherence_pct")
    )


def alert_rules(spark: SparkSession, base: str, now: datetime = NOW, day: date = TODAY) -> DataFrame:
    """Rule breaches per pipeline: failure, freshness, quarantine spike and waiting backlog."""
    reg = table(spark, base, "table_registry").select(*PIPE, "max_delay_minutes")
    rl = table(spark, base, "run_log")
    dots = stage_state(rl)
    failure = reg.join(dots, on=PIPE, how="left").select(
        *PIPE,
        F.lit("FAILURE").alias("alert_type"),
        F.when((F.col("extract_dot") == "crit") | (F.col("production_dot") == "crit"), 1.0).otherwise(0.0).alias("value"),
        F.lit(0.0).alias("threshold"),
    )
    fr = reg.filter(F.col("max_delay_minutes").isNotNull()).join(successes(rl), on=PIPE, how="left")
    sla = fr.select(
        *PIPE,
        F.lit("SLA_BREACH").alias("alert_type"),
        F.floor(seconds_between(_ts(now), F.col("last_ok")) / 60).cast("double").alias("value"),
        F.col("max_delay_minutes").cast("double").alias("threshold"),
    )
    rates = quarantine_rates(rl).filter(F.col("run_date") == F.lit(day))
    spike = reg.join(rates, on=PIPE, how="inner").filter(F.col("rate_pct").isNotNull()).select(
        *PIPE, F.lit("QUARANTINE_SPIKE").alias("alert_type"), F.col("rate_pct").alias("value"), F.lit(PAUSE_RATE_PCT).alias("threshold")
    )
    pend = table(spark, base, "wbatch_log").filter(F.col("status") == "pending").groupBy(*PIPE).agg(F.count(F.lit(1)).alias("n"))
    backlog_alert = reg.join(pend, on=PIPE, how="left").select(
        *PIPE,
        F.lit("WAITING_BACKLOG").alias("alert_type"),
        F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("value"),
        F.lit(float(WAITING_BACKLOG_LIMIT)).alias("threshold"),
    )
    allm = failure.unionByName(sla).unionByName(spike).unionByName(backlog_alert)
    return allm.filter(
        F.col("value").isNull() & (F.col("alert_type") == "SLA_BREACH") | (F.col("value") > F.col("threshold"))
    )


def log_page(spark: SparkSession, base: str, page: int = 3, size: int = 50) -> DataFrame:
    """One page of the pending waiting log, oldest first, with total and page count.

    The total is one scalar count; the page itself is a distributed top-k (offset + limit).
    """
    wb = table(spark, base, "wbatch_log").filter(F.col("status") == "pending")
    total = wb.count()
    pages = max(1, math.ceil(total / size))
    page = min(max(page, 1), pages)
    offset = (page - 1) * size
    rows = wb.orderBy("created_at", "wbatch_id").offset(offset).limit(size)
    w = Window.orderBy("created_at", "wbatch_id")
    return rows.select(
        (F.row_number().over(w) + F.lit(offset)).cast("bigint").alias("position"),
        "wbatch_id",
        "table_name",
        "existence_value",
        "row_count",
        "created_at",
        F.lit(total).cast("bigint").alias("total"),
        F.lit(pages).cast("bigint").alias("pages"),
    )


def console_recent(spark: SparkSession, base: str, n: int = 30, width: int = 90) -> DataFrame:
    """The latest console statements, cut to ``width`` characters (a top-k report)."""
    cl = table(spark, base, "console_log").orderBy(F.desc("id")).limit(n)
    return cl.select("id", "ran_at", "status", "row_count", "elapsed_ms", F.left("statement_text", F.lit(width)).alias("statement"))


def raw_run_tail(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The newest raw run-log rows (a top-k report)."""
    return (
        table(spark, base, "run_log")
        .orderBy(F.desc("id"))
        .limit(n)
        .select(
            "id",
            "run_id",
            "stage",
            "status",
            "rows_processed",
            "rows_to_production",
            "rows_to_waiting",
            "rows_quarantined",
            "error_message",
            "started_at",
        )
    )


def compact_counts(spark: SparkSession, base: str, now: datetime = NOW) -> DataFrame:
    """Row counts and ages of run-log rows as short card labels."""
    rl = table(spark, base, "run_log").filter(F.col("rows_processed").isNotNull())
    return rl.select(
        "id",
        compact_count(F.col("rows_processed")).alias("label"),
        short_age(seconds_between(_ts(now), F.col("started_at"))).alias("age"),
    )


def filter_logs(
    log: DataFrame,
    source_id: int | None = None,
    table_name: str | None = None,
    status: str | None = None,
    reason: str | None = None,
    older_than_hours: float | None = None,
    now: datetime = NOW,
    status_column: str = "status",
    time_column: str = "created_at",
) -> DataFrame:
    """A control log narrowed by any of: source, table, status, reason, minimum age (ANDed)."""
    out = log
    if source_id is not None:
        out = out.filter(F.col("source_id") == source_id)
    if table_name is not None:
        out = out.filter(F.col("table_name") == table_name)
    if status is not None:
        out = out.filter(F.col(status_column) == status)
    if reason is not None:
        out = out.filter(F.col("reason") == reason)
    if older_than_hours is not None:
        out = out.filter(F.col(time_column) < _ts(now) - F.make_dt_interval(secs=F.lit(older_than_hours * 3600)))
    return out
