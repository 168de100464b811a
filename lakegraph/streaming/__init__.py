"""streaming of lakegraph."""
