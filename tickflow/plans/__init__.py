"""End-to-end pipelines composed from operators, sources and sinks."""
