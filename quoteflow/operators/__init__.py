"""DataFrame -> DataFrame building blocks: validity, graph, lookups, pricing, stock, decisions, reports."""
