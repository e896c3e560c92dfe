"""Registries of the reports, checks and streaming jobs available from the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from martwright.audits import catalog, feeds, landing_zone, lines
from martwright.baskets import affinity
from martwright.inventory import replenishment, stockouts, timeline, valuation
from martwright.learning.categories import category_suggestion
from martwright.learning.elasticity import price_elasticity
from martwright.learning.forecast import demand_forecast
from martwright.learning.segments import sku_segments
from martwright.learning.smoothing import demand_smoothing
from martwright.learning.stockouts import stockout_prediction
from martwright.models.star import Star
from martwright.quality import suites
from martwright.reports import (
    assortment,
    dashboard,
    estimates,
    margins,
    restatements,
    trends,
)
from martwright.streaming.exports import CsvLanding, ExportsToMarts
from martwright.streaming.job import StreamJob
from martwright.streaming.lines import ExtractQuality, LineCleaning
from martwright.streaming.orders import DailyChannelOrders, OrderFactStream
from martwright.streaming.stock import LatestInventory, ReorderAlerts
from martwright.streaming.velocity import SkuVelocity

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        dashboard.dashboard_kpis,
        dashboard.channel_economics,
        dashboard.category_revenue,
        dashboard.velocity_at_risk,
        trends.daily_channel_sales,
        trends.category_seasonality,
        trends.revenue_bridge,
        trends.order_volume_anomalies,
        margins.margin_subtotals,
        margins.discount_band_margin,
        margins.loss_making_listings,
        margins.margin_at_historical_cost,
        restatements.replay_month_end_reports,
        assortment.top_skus_by_channel,
        assortment.sku_abc_classes,
        assortment.state_sales,
        assortment.price_outlier_lines,
        estimates.approx_active_assortment,
        estimates.approx_order_value_quantiles,
        estimates.approx_bestsellers,
        timeline.inventory_daily_filled,
        timeline.sku_velocity_history,
        timeline.stock_movement_check,
        replenishment.replenishment_policy,
        replenishment.reorder_suggestions,
        replenishment.purchase_priorities,
        replenishment.safety_stock,
        replenishment.lead_time_sensitivity,
        stockouts.stockout_episodes,
        stockouts.stockout_lost_sales,
        stockouts.stockout_risk_backtest,
        valuation.inventory_turnover,
        valuation.dead_stock,
        valuation.stock_aging,
        lines.orphan_order_lines,
        lines.orphan_sku_matches,
        lines.price_repair_audit,
        lines.revenue_reconciliation,
        lines.late_revenue_by_day,
        feeds.feed_stalls,
        feeds.stock_count_coverage,
        landing_zone.rejection_summary,
        landing_zone.duplicate_key_conflicts,
        landing_zone.approx_column_profile,
        catalog.product_margin_audit,
        catalog.stable_sku_attributes,
        affinity.skus_bought_together,
        affinity.co_purchase_groups,
        affinity.anchor_product_rank,
        affinity.frequent_bundles,
        demand_smoothing,
        demand_forecast,
        stockout_prediction,
        price_elasticity,
        sku_segments,
        category_suggestion,
    )
}

CHECKS: dict[str, Callable[[Star], DataFrame]] = {
    "gate": lambda star: suites.check(star, suites.gate_suites()),
    "model_tests": lambda star: suites.check(
        star, {suites.MODEL_TESTS: suites.model_tests()}
    ),
    "reconciliation": lambda star: suites.check(
        star, {"reconciliation": suites.reconciliation_suite()}
    ),
    "blind_spots": lambda star: suites.check(
        star, {"blind_spots": suites.coverage_gap_suite()}
    ),
    "raw_lines": suites.check_raw_lines,
}

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        CsvLanding,
        ExportsToMarts,
        LineCleaning,
        ExtractQuality,
        OrderFactStream,
        DailyChannelOrders,
        LatestInventory,
        ReorderAlerts,
        SkuVelocity,
    )
}


def configure_report(
    name: str, overrides: Iterable[str]
) -> Callable[[Star], DataFrame]:
    """Bind ``NAME=VALUE`` overrides to a report, parsing each value as the type of the parameter's default."""
    _star, *parameters = inspect.signature(REPORTS[name]).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    kwargs = {}
    for override in overrides:
        parameter, _, raw_value = override.partition("=")
        if parameter not in defaults:
            raise ValueError(
                f"{name} has no parameter {parameter!r}; it has {', '.join(defaults) or 'none'}"
            )
        kwargs[parameter] = _parse_as_default_type(defaults[parameter], raw_value)
    return partial(REPORTS[name], **kwargs)


def _parse_as_default_type(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_as_default_type(default[0], part)
            for part in raw_value.split(",")
            if part
        )
    return type(default)(raw_value)
