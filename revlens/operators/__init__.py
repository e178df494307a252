"""DataFrame operators: filters, aggregates, top-k, word counts, data
quality, sketches, text features, models and metrics."""
