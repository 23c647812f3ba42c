"""Quality gate and alerts over the bronze-to-silver step."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakecandle.operators import quality as Q
from lakecandle.operators import fx, quotes, trades
from lakecandle.plans import inputs
from lakecandle.sources.tables import stage_to


def quality_gate(spark: SparkSession, data_dir: str, late_after_ms: int = 3_600_000,
                 allowed: Mapping[str, int] | None = None) -> DataFrame:
    """All eight checks with their violations and whether each passes.

    Each bronze table is parsed once: the typed rows are written, and all checks read those.
    """
    tc, _ = stage_to(spark, inputs.classified_trades(spark, data_dir).drop("raw_json"))
    qc, _ = stage_to(spark, inputs.classified_quotes(spark, data_dir).drop("raw_json"))
    kept = trades.dedup_trades(tc)
    days = fx.asof_join(fx.trade_date_calendar(kept), inputs.rates(spark, data_dir))
    return Q.quality_checks(tc, qc, kept, quotes.dedup_quotes(qc), days, late_after_ms, allowed)


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows for failed checks (including use of a substitute exchange rate)."""
    return Q.alerts(quality_gate(spark, data_dir))
