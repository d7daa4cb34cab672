"""Jobs: the clustering entry points and the named queries built on the operators."""
