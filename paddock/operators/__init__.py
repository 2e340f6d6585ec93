"""DataFrame-to-DataFrame operators: cleaning, point-in-time features, splits and evaluation."""
