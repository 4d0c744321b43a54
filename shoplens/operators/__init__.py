"""DataFrame-in, DataFrame-out operators of the shop's data work."""
