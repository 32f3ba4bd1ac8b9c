"""DataFrame operators: statistics, sketches, graph building, linear algebra, ranking."""
