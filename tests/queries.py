"""Query names and the jobs that compute them, for tests."""

from loglens.plans import evaluation, features, logs, profile, subscribers
from loglens.streaming import jobs as streams

BATCH = {
    "read_log_lines": logs.read_log_lines,
    "parse_access_log": logs.parse_access_log,
    "parse_wire_events": logs.parse_wire_events,
    "quarantine_malformed_lines": logs.quarantine_malformed_lines,
    "render_access_log": logs.render_access_log,
    "export_log_text": logs.export_log_text,
    "strip_labels": logs.strip_labels,
    "add_unix_time": logs.add_unix_time,
    "preview_rows": logs.preview_rows,
    "labelled_csv_round_trip": logs.labelled_csv_round_trip,
    "render_parse_round_trip": logs.render_parse_round_trip,
    "value_pools": profile.value_pools,
    "method_shares": profile.method_shares,
    "log_bounds": profile.log_bounds,
    "traffic_profile": profile.traffic_profile,
    "running_clock": profile.running_clock,
    "index_categoricals": features.index_categoricals,
    "capped_vocabulary_index": features.capped_vocabulary_index,
    "index_label": features.index_label,
    "unmapped_labels": features.unmapped_labels,
    "assemble_features": features.assemble_features,
    "fit_features": features.fit_features,
    "inference_features": features.inference_features,
    "label_prediction_pairs": evaluation.label_prediction_pairs,
    "filter_anomalies_binary": evaluation.filter_anomalies_binary,
    "filter_anomalies_multiclass": evaluation.filter_anomalies_multiclass,
    "anomaly_report": evaluation.anomaly_report,
    "name_predictions": evaluation.name_predictions,
    "prediction_distribution": evaluation.prediction_distribution,
    "confusion_counts": evaluation.confusion_counts,
    "binary_metrics": evaluation.binary_metrics,
    "area_under_roc": evaluation.area_under_roc,
    "area_under_roc_binned": evaluation.area_under_roc_binned,
    "multiclass_metrics": evaluation.multiclass_metrics,
    "compare_models": evaluation.compare_models,
    "compare_models_by_metric": evaluation.compare_models_by_metric,
    "validate_addresses": subscribers.validate_addresses,
    "register_subscribers": subscribers.register_subscribers,
}

STREAMING = {
    "read_topic": streams.read_topic,
    "stream_parsed_events": streams.stream_parsed_events,
    "stream_to_table": streams.stream_to_table,
    "with_event_watermark": streams.with_event_watermark,
    "anomaly_report_stream": streams.anomaly_report_stream,
    "windowed_traffic_counts": streams.windowed_traffic_counts,
    "run_streams_on_one_source": streams.run_streams_on_one_source,
}
