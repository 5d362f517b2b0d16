"""Clinical analytics built on event data and severity scores."""
