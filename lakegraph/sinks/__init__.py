"""sinks of lakegraph."""
