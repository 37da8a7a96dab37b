"""Readers and writers for stored logs, Kafka topics, replays, job outputs and scratch storage."""
