"""DataFrame operators: preparation, reshaping, scoring, training, evaluation."""
