"""Reports on the star schema. Each aggregates first so dimension joins and window functions run on a small result."""
