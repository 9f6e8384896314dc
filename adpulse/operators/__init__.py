"""DataFrame operators: relational building blocks, ad-click analytics, graph,
grid and clustering jobs."""
