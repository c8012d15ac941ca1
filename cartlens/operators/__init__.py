"""DataFrame operators of the analytics layers."""
