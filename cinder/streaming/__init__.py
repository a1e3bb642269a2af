"""Structured Streaming jobs: incremental copies, changelogs, replays,
micro-batch hand-off, scoring and online learning."""
