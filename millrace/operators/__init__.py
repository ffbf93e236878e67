"""DataFrame-in, DataFrame-out operators; nothing here reads or writes tables."""
