"""Structured Streaming forms of the jobs: file-replayed streams with watermarks, stateful
processors and exactly-once sinks. Every query keeps its checkpoint below the session's
shared checkpoint folder so it can be stopped and restarted."""
