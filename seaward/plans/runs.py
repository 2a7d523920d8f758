"""Reports over recorded triage runs and logged model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaward.operators import runs as ops
from seaward.plans.alerts import CLASSIFIED_ALERTS_SQL
from seaward.operators.planning import cost_impact as cost_runs
from seaward.operators.triage import classify_alerts
from seaward.sources.tables import read_alerts, read_model_replies, read_triage_runs


def latest_triage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_triage_runs(read_triage_runs(spark, tables_dir))


def cost_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_runs(read_triage_runs(spark, tables_dir)).select(
        "run_id", "alert_id", "full_context", "tier", "cost_impact"
    )


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.compare_runs(latest_triage_runs(spark, tables_dir))


def mode_comparison_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mode_comparison_summary(compare_runs(spark, tables_dir))


def model_reply_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.model_reply_stats(read_model_replies(spark, tables_dir))


def triage_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    hubs = classify_alerts(read_alerts(spark, tables_dir)).select("alert_id", "affected_hub")
    return ops.triage_cost_summary(latest_triage_runs(spark, tables_dir), hubs)


def triage_response_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = classify_alerts(read_alerts(spark, tables_dir)).select(
        "alert_id", "affected_hub", "raised_at"
    )
    return ops.triage_response_lag(latest_triage_runs(spark, tables_dir), classified)


# --- SQL statements of the same results (DuckDB dialect) ---

LATEST_TRIAGE_RUNS_SQL = """
SELECT alert_id, full_context, run_id, started_at, db_latency, inference_time, throughput,
       accuracy, route_count
FROM (SELECT *, row_number() OVER (PARTITION BY alert_id, full_context
                                   ORDER BY started_at DESC, run_id DESC) AS rn
      FROM triage_runs) WHERE rn = 1"""

_COSTED = """
SELECT *,
  CASE WHEN full_context AND route_count >= 1 THEN 'full' ELSE 'degraded' END AS tier,
  CASE WHEN full_context AND route_count >= 1
       THEN 12000 + ((round(db_latency * 100)::BIGINT + round(inference_time * 100)::BIGINT) * 15) // 100
       ELSE 145000 + ((round(db_latency * 100)::BIGINT + round(inference_time * 100)::BIGINT) * 750) // 100
  END AS cost_impact
FROM {source}"""

COST_IMPACT_SQL = (
    "SELECT run_id, alert_id, full_context, tier, cost_impact FROM ("
    + _COSTED.format(source="triage_runs")
    + ")"
)

COMPARE_RUNS_SQL = f"""
WITH c AS ({_COSTED.format(source=f"({LATEST_TRIAGE_RUNS_SQL})")}),
d AS (SELECT * FROM c WHERE NOT full_context), f AS (SELECT * FROM c WHERE full_context)
SELECT d.alert_id,
  d.db_latency - f.db_latency AS latency_saved,
  CASE WHEN round(f.db_latency * 100) = 0 THEN 0.0
       ELSE ((20 * round(d.db_latency * 100)::BIGINT + round(f.db_latency * 100)::BIGINT)
             // (2 * round(f.db_latency * 100)::BIGINT)) / 10.0 END AS speedup,
  f.throughput - d.throughput AS throughput_gain,
  (floor((f.accuracy::DECIMAL(24, 6) - d.accuracy::DECIMAL(24, 6)) * 10 + 0.5) / 10)::DOUBLE
    AS accuracy_gain,
  d.cost_impact - f.cost_impact AS cost_saved
FROM d JOIN f ON d.alert_id = f.alert_id"""

MODE_COMPARISON_SUMMARY_SQL = f"""
SELECT count(*) AS alerts, avg(latency_saved) AS mean_latency_saved,
       avg(speedup) AS mean_speedup, avg(throughput_gain)::DOUBLE AS mean_throughput_gain,
       avg(accuracy_gain) AS mean_accuracy_gain,
       coalesce(sum(cost_saved), 0)::BIGINT AS total_cost_saved
FROM ({COMPARE_RUNS_SQL})"""

MODEL_REPLY_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_replies)
SELECT step, model_name, count(*) AS calls,
       count(*) FILTER (WHERE error IS NOT NULL OR reply IS NULL) AS failures,
       (count(*) - count(*) FILTER (WHERE error IS NOT NULL OR reply IS NULL))::DOUBLE
         / count(*) AS success_rate,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM r GROUP BY step, model_name"""

TRIAGE_COST_SUMMARY_SQL = f"""
WITH c AS ({_COSTED.format(source=f"({LATEST_TRIAGE_RUNS_SQL})")}),
h AS (SELECT alert_id, affected_hub FROM ({CLASSIFIED_ALERTS_SQL}))
SELECT h.affected_hub, c.tier, count(*) AS runs, count(c.cost_impact) AS costed_runs,
       coalesce(sum(c.cost_impact), 0)::BIGINT AS total_cost, max(c.cost_impact) AS max_cost
FROM c LEFT JOIN h ON c.alert_id = h.alert_id GROUP BY h.affected_hub, c.tier"""

TRIAGE_RESPONSE_LAG_SQL = f"""
WITH l AS ({LATEST_TRIAGE_RUNS_SQL}), c AS ({CLASSIFIED_ALERTS_SQL}),
j AS (SELECT c.affected_hub, l.full_context,
             floor((epoch_us(l.started_at) - epoch_us(c.raised_at)) / 1000000)::BIGINT AS lag
      FROM l JOIN c ON l.alert_id = c.alert_id)
SELECT affected_hub, full_context, count(*) AS runs, avg(lag) AS mean_lag_s,
       max(lag) AS max_lag_s, count(*) FILTER (WHERE lag < 0) AS started_before_raised
FROM j GROUP BY affected_hub, full_context"""
