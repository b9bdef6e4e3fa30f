"""Expected results of the deterministic queries as SQL, in DuckDB's dialect.

Each file in ``sql/`` computes one stage and names the stages it reads in a
``-- needs:`` header line. ``expected_sql`` chains a stage and everything it
needs into one ``WITH`` statement over the input tables (registered as views
under their table names). The tests run these statements beside the Spark
queries as an independent statement of what each query returns.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Query name -> the stage whose rows it returns.
QUERY_STAGES = {
    "clean_observations": "clean_observations",
    "target_panel_job": "target_panel",
    "delivery_weekly_means": "delivery_means",
    "revision_merge_job": "merged_panel",
    "delivery_coverage": "delivery_coverage",
    "revision_changes": "revision_changes",
    "fallback_keys": "fallback_keys",
    "aux_panel_job": "aux_panel",
    "aux_week_grid": "week_grid",
    "aux_densify": "aux_dense",
    "aux_coverage": "aux_coverage",
    "nearest_neighbor": "nearest",
    "neighbor_ratio": "nn_ratio",
    "neighbor_fill": "neighbor_fill_view",
    "time_interpolation": "aux_interpolated",
    "edge_fill": "aux_edge_filled",
    "aux_smoothing": "aux_smooth_view",
    "aux_imputation_job": "aux_imputed",
    "class_filter": "class_filter",
    "key_normalization": "key_normalization",
    "week_floor": "week_floor",
    "price_parse": "price_parse",
    "feed_validation_report": "feed_validation",
    "panel_profile": "panel_profile",
    "lag_features": "lag_features",
    "lagged_mean": "lagged_mean",
    "aux_for_target_weeks": "aux_for_target",
    "feature_table_job": "features",
    "temporal_split": "temporal_split",
    "key_indicator_index": "key_index",
    "last_rows": "last_rows",
    "latest_state": "latest_state",
    "recent_momentum": "momentum",
    "recent_mean": "recent_mean",
    "forecast_grid": "forecast_grid",
    "naive_forecast_job": "naive_forecast",
    "baseline_residual_bias": "baseline_bias",
    "baseline_hybrid_forecast": "baseline_hybrid",
    "baseline_score": "baseline_score",
    "forecast_as_of": "forecast_as_of",
    "naive_backtest": "naive_backtest",
    "aux_late_readings": "aux_late_readings",
}


@lru_cache(maxsize=None)
def _stage(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = tuple(n.strip() for n in line[len("-- needs:"):].split(",") if n.strip())
        elif not line.startswith("--"):
            body.append(line)
    return needs, "\n".join(body).strip()


def _ordered(name: str, seen: dict[str, None]) -> None:
    if name in seen:
        return
    for dep in _stage(name)[0]:
        _ordered(dep, seen)
    seen[name] = None


def stage_sql(stage: str) -> str:
    """One statement computing ``stage`` from the input tables."""
    order: dict[str, None] = {}
    _ordered(stage, order)
    ctes = ",\n".join(f"{n} AS (\n{_stage(n)[1]}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {stage}"


def expected_sql(query: str) -> str:
    return stage_sql(QUERY_STAGES[query])
