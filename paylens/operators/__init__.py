"""DataFrame-to-DataFrame transforms, grouped by subject: merchants, labels, history,
traffic, shaping and models."""
