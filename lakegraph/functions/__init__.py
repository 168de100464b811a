"""functions of lakegraph."""
