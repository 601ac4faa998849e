"""Incremental updates to the lake layers with Structured Streaming.

Each `start_*` function takes streaming DataFrames from any source and starts a query. Each
`stream_*` job replays a table through one of them as a file stream, stopping and restarting the
query between input batches. Late rows are never dropped, so no watermarks are set.
"""
