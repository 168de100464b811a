"""plans of lakegraph."""
