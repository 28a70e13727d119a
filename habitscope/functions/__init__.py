"""Column expressions shared by the analyses, and aggregation over user_id joins without producing pairs."""
