"""Production model monitoring: drift, performance degradation, alerts, retraining and latency."""
