"""Jobs that rebuild, export or rewrite stored tables."""
