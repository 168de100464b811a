"""sources of lakegraph."""
