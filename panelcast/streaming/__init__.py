"""Structured Streaming jobs that keep the weekly panels and forecasts current as feed files arrive."""

from panelcast.streaming.panels import (
    aux_weekly_mean_stream,
    forecast_refresh_stream,
    revision_upsert_stream,
)

__all__ = ["aux_weekly_mean_stream", "forecast_refresh_stream", "revision_upsert_stream"]
