"""Reference SQL for the queries whose result plain SQL can state.

Each statement runs in DuckDB over the landed tables registered as views
under their own names (`price_loads`, `load_runs`, `tickers`). They are an
independent statement of what the Spark jobs compute, written row-at-a-time
with windows and `QUALIFY`, and the tests compare the jobs with them.
"""

from __future__ import annotations

from barwise.operators import forecast, indicators, loads, peers, quality, reports, staging


def over_staged(sql: str) -> str:
    """`sql` with the relation `staged` bound to the staged bars."""
    return f"WITH staged AS ({staging.STAGED_BARS_SQL}) SELECT * FROM ({sql})"


def over_indicators(sql: str) -> str:
    """`sql` with `staged` and `indicators` bound to the staged and indicator rows."""
    return (
        f"WITH staged AS ({staging.STAGED_BARS_SQL}), "
        f"indicators AS ({indicators.DAILY_INDICATORS_SQL}) SELECT * FROM ({sql})"
    )


def statements() -> dict[str, str]:
    """Query name to its reference statement."""
    return {
        "normalize_prices": staging.NORMALIZED_BARS_SQL,
        "dedup_prices": staging.VALUE_DEDUPLICATED_BARS_SQL,
        "stage_prices": staging.STAGED_BARS_SQL,
        "gain_loss": over_staged(indicators.GAIN_LOSS_SQL),
        "fact_indicators": over_staged(indicators.DAILY_INDICATORS_SQL),
        "latest_close": over_indicators(reports.LATEST_CLOSE_SQL),
        "pct_change": over_indicators(reports.PCT_CHANGE_SQL),
        "avg_volume_30": over_staged(reports.AVG_VOLUME_30_SQL),
        "close_trend": over_indicators(reports.CLOSE_TREND_2025_SQL),
        "moving_averages": over_indicators(reports.MOVING_AVERAGES_SQL),
        "rsi_vs_return": over_indicators(reports.RSI_VS_RETURN_SQL),
        "monthly_volume": over_staged(reports.MONTHLY_VOLUME_SQL),
        "symbol_dashboard": over_indicators(reports.SYMBOL_DASHBOARD_SQL),
        "load_summary": loads.LOAD_SUMMARY_SQL,
        "late_bars": loads.LATE_BARS_SQL,
        "bar_revisions": loads.BAR_REVISIONS_SQL,
        "ticker_coverage": over_staged(loads.TICKER_COVERAGE_SQL),
        "quarantine_invalid_bars": quality.QUARANTINED_ROWS_SQL,
        "check_unique": quality.REPEATED_LOAD_KEYS_SQL,
        "correlated_peers": over_staged(peers.CORRELATED_PEERS_SQL),
        "forecast_fit": over_staged(forecast.DRIFT_FIT_SQL),
        "forecast_predict": over_staged(forecast.DRIFT_FORECAST_SQL),
    }
