"""DataFrame-to-DataFrame transforms; none of them performs I/O."""
