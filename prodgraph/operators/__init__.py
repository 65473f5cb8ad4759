"""DataFrame -> DataFrame operators: conformance, graph and dictionary builders, analytics."""
