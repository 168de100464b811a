"""operators of lakegraph."""
