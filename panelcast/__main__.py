"""Run one job over a table folder: ``python -m panelcast JOB --data DIR [--out PATH | --show N]``.

With ``--out`` the result replaces the table at PATH atomically (with a
column-type sidecar); otherwise the first N rows are printed.  Under
``spark-submit`` the cluster's session settings apply; locally a session with
the library defaults is built.
"""

from __future__ import annotations

import argparse

from panelcast.plans import features, monitoring, news, prices, runs, signals, streams

JOBS = {
    "ingest_prices": prices.ingest_prices,
    "daily_dividends": prices.daily_dividends,
    "bar_quality_report": prices.bar_quality_report,
    "price_fetch_requests": prices.price_fetch_requests,
    "latest_bars": prices.latest_bars,
    "next_close_labels": prices.next_close_labels,
    "build_features": features.build_features,
    "latest_features": features.latest_features,
    "build_extended_features": features.build_extended_features,
    "feature_coverage": features.feature_coverage,
    "training_frame": features.training_frame,
    "ratio_split": features.ratio_split,
    "full_history_split": features.full_history_split,
    "refresh_features": features.refresh_features,
    "period_split": features.period_split,
    "sequence_windows": features.sequence_windows,
    "next_step_windows": features.next_step_windows,
    "fit_scalers": features.fit_scalers,
    "scale_features": features.scale_features,
    "split_profile": features.split_profile,
    "ingest_signal_replies": signals.ingest_signal_replies,
    "signal_reply_rejects": signals.signal_reply_rejects,
    "latest_signals": signals.latest_signals,
    "signal_backlog": signals.signal_backlog,
    "signal_coverage": signals.signal_coverage,
    "build_signal_prompts": signals.build_signal_prompts,
    "parse_news_responses": news.parse_news_responses,
    "ingest_news": news.ingest_news,
    "news_fetch_requests": news.news_fetch_requests,
    "month_slices": news.month_slices,
    "news_coverage_gaps": news.news_coverage_gaps,
    "approx_distinct_links": news.approx_distinct_links,
    "news_window_digest": news.news_window_digest,
    "recover_run_params": runs.recover_run_params,
    "run_metric_history": runs.run_metric_history,
    "early_stop_epochs": runs.early_stop_epochs,
    "best_epochs": runs.best_epochs,
    "grid_leaderboard": runs.grid_leaderboard,
    "nominate_challengers": runs.nominate_challengers,
    "register_versions": runs.register_versions,
    "resolve_models": runs.resolve_models,
    "alias_history": runs.alias_history,
    "candidate_grid": runs.candidate_grid,
    "forecast_errors": monitoring.forecast_errors,
    "monitor_summary": monitoring.monitor_summary,
    "holdout_metrics": monitoring.holdout_metrics,
    "weighted_loss": monitoring.weighted_loss,
    "forecast_error_quantiles": monitoring.forecast_error_quantiles,
    "latest_model_window": monitoring.latest_model_window,
    "monitor_windows": monitoring.monitor_windows,
    "stream_bar_ingest": streams.stream_bar_ingest,
    "stream_news_ingest": streams.stream_news_ingest,
    "stream_signal_ingest": streams.stream_signal_ingest,
    "stream_forecast_monitor": streams.stream_forecast_monitor,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding the raw tables")
    parser.add_argument("--out", help="table path to replace with the result")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    from panelcast.session import get_spark
    from panelcast.sources.tables import write_table

    spark = get_spark(app_name=f"panelcast-{args.job}")
    result = JOBS[args.job](spark, args.data)
    if args.out:
        print(write_table(result, args.out))
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
