"""Structured Streaming: landing the telemetry topic, continuous validation, live aggregates."""
